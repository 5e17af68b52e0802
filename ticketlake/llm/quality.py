"""Document quality filtering by weak supervision: a label model weights the votes of the rules.

No single rule is decisive. Rule accuracies are learnt from their agreement across the corpus. Only
the document count for each vote pattern is collected to the driver: at most 3 ** rules rows.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm import label_model
from ticketlake.llm.arrays import split_batches
from ticketlake.llm.corpus import step, unique_column_name, sanitised_text
from ticketlake.llm.label_model import LabelModel
from ticketlake.llm.signals import SIGNALS, compute_signals


class Rule(NamedTuple):
    """SQL conditions on the signals under which a rule votes; otherwise it abstains."""

    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = {
    "length": Rule("n_words < 50"),
    "word_length": Rule("word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "letters": Rule("n_letter_words < 0.7 * n_words"),
    "capitals": Rule("n_capital_words > 0.4 * n_words"),
    "noise": Rule("n_noisy_words > 0.1 * n_words"),
    "plain_words": Rule(
        "n_plain_words < 0.65 * n_words", good="n_plain_words > 0.8 * n_words"
    ),
    "stop_words": Rule("n_stop_words < 2", good="n_stop_words > 0.12 * n_words"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "stutter": Rule("n_doubled_words > 0.2 * n_words"),
    "repeated_phrases": Rule("n_repeat_words > 0.4 * n_words"),
    "running_text": Rule(
        "n_noisy_words + n_symbols + n_doubled_words > 0.3 * n_words",
        good="n_letter_words - n_capital_words - n_noisy_words - n_doubled_words > 0.85 * n_words",
    ),
}

# Documents rejected regardless of the votes: too short to assess, or mostly repetition.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def assess_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Score the quality of each document.

    Returns ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept``, ``quality`` and ``objections``.
    ``quality`` is the posterior probability that the document is good, and ``objections`` lists the
    rules that voted against it. A row is kept if it reaches ``min_quality`` and does not match
    ``BASE_FAILURE_CONDITION``. Null text has no words and fails. Rows are not deduplicated.
    """
    with_signals = documents.select(
        F.col("doc_id").cast("long"), _compute_signals().alias("signals")
    )
    signals = step(with_signals.select("doc_id", "signals.*"))
    return _with_quality_columns(
        signals, rules, fit_label_model(signals, rules), min_quality
    )


def drop_low_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all their original columns.

    Signals are computed twice, to fit the model and to filter, to avoid shuffling or storing text.
    """
    row_col = unique_column_name(documents, "row")
    with_signals = documents.select(
        F.struct("*").alias(row_col), _compute_signals().alias("signals")
    )
    signals = with_signals.select(row_col, "signals.*")
    scored = _with_quality_columns(
        signals, rules, fit_label_model(signals, rules), min_quality
    )
    return scored.filter("kept").select(f"{row_col}.*")


def fit_label_model(
    signals: DataFrame, rules: Mapping[str, Rule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``signals``."""
    pattern_counts = signals.groupBy(*(rule.vote() for rule in rules.values())).count()
    matrix = np.array(sorted(pattern_counts.collect()), np.float64).reshape(
        -1, len(rules) + 1
    )
    return label_model.fit(matrix[:, :-1], matrix[:, -1])


def _compute_signals() -> Column:
    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], 2 << 20)
        return pa.concat_arrays([compute_signals(batch["text"]) for batch in batches])

    schema = ", ".join(f"{name} long" for name in SIGNALS)
    # Mark the UDF nondeterministic so the optimiser does not inline it into every predicate using it.
    return F.arrow_udf(compute_batch_signals, schema).asNondeterministic()(
        sanitised_text()
    )


def _with_quality_columns(
    signals: DataFrame, rules: Mapping[str, Rule], model: LabelModel, min_quality: float
) -> DataFrame:
    quality = model.posterior([rule.vote() for rule in rules.values()])
    failed_rules = (F.when(F.expr(rule.bad), name) for name, rule in rules.items())
    return signals.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "kept": ~F.expr(BASE_FAILURE_CONDITION) & (quality >= min_quality),
            "quality": quality,
            "objections": F.array_compact(F.array(*failed_rules)),
        }
    )
