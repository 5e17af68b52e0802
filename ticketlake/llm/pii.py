"""PII detection with boosted trees over candidate spans, using Spark's built-in functions.

Generators produce many overlapping candidate spans (see ``pii_candidates``). Spans confirmed by a
base rule, such as a card number with a valid check digit, are always reported. The rest are scored
by boosted trees on format and context features, and reported if their calibrated probability meets
the threshold for their kind. The model is embedded in the expression, so no shuffle is needed.
"""

import functools
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scaling,
    logistic,
)
from ticketlake.llm.corpus import sanitised_text
from ticketlake.llm.pii_candidates import KINDS, candidates, extract_features
from ticketlake.llm.pii_examples import generate_labelled_examples
from ticketlake.llm.spans import let, mask_spans, sort_spans
from ticketlake.sources.files import Folder

MAX_TRAINING_SPANS = 100_000

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Return whether a candidate's calibrated probability meets the threshold for its kind."""
        margin = let(extract_features(span), self.trees.margin)
        prob = 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
        kind_thresholds = (
            F.when(span["kind"] == kind, threshold)
            for kind, threshold in self.thresholds.items()
        )
        return prob >= F.coalesce(*kind_thresholds)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder that does not already contain one."""
        Folder(spark, path).write_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PiiModel":
        """Load a model written by ``save``."""
        saved = Folder(spark, path).read_json(_MODEL_FILE)
        trees = saved.pop("trees")
        return cls(BoostedTrees(tuple(trees["trees"]), trees["depth"]), **saved)


def train(
    labelled: DataFrame, max_spans: int = MAX_TRAINING_SPANS, miss_cost: float = 2.0
) -> PiiModel:
    """Fit a model to rows of ``text`` and ``truth``, an array of ``start``, ``end`` and ``kind``.

    Uses a hash-based sample of at most ``max_spans`` candidates. Two thirds of the texts train the
    trees. The rest are held out for calibration and to choose the minimum-cost threshold per kind,
    where a false negative costs as much as ``miss_cost`` false positives. Raises ``ValueError`` if
    either split has no candidates.
    """
    span = F.col("span")
    span_key = F.struct(*(span[name].alias(name) for name in ("start", "end", "kind")))
    sample = (
        labelled.select(
            "text", "truth", F.explode(let(sanitised_text(), candidates)).alias("span")
        )
        .filter(~span["base"])
        .orderBy(F.xxhash64("text", span))
        .limit(max_spans)
        .select(
            extract_features(span),
            F.coalesce(F.array_contains("truth", span_key), F.lit(False)),
            span["kind"],
            F.pmod(F.xxhash64("text"), F.lit(3)) == 0,
        )
        .collect()
    )
    if len({row[-1] for row in sample}) < 2:
        raise ValueError("too few labelled candidates to fit and to calibrate a model")
    features, labels, kinds, is_holdout = map(np.array, zip(*sample))
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins, labels, kinds = (
        trees.margins(features[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = logistic(slope * margins + intercept)
    thresholds = {
        kind: _find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


@functools.lru_cache(maxsize=1)
def default_model(spark: SparkSession) -> PiiModel:
    """Train on the built-in examples once per session, for use when there is no labelled data."""
    return train(generate_labelled_examples(spark))


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` in code points, sorted by kind, then start.

    Each span has a ``kind`` and a ``base`` flag that is set if a base rule found it. Spans may
    overlap, but a model-detected span is dropped if it is nested in the span that starts before
    it. A null or empty text has no spans.
    """
    spans = let(sanitised_text(), lambda text: _detect_spans(text, model))
    kinds = F.lit(list(KINDS))
    sorted_spans = sort_spans(
        spans, lambda span: [F.array_position(kinds, span["kind"])]
    )
    return documents.select(F.col("doc_id").cast("long"), sorted_spans.alias("spans"))


def redact_pii(documents: DataFrame, model: PiiModel, mask: str = "[PII]") -> DataFrame:
    """Replace each run of PII spans in ``text`` with ``mask``, keeping rows, columns and nulls."""
    redacted = let(
        sanitised_text(),
        lambda text: mask_spans(text, _detect_spans(text, model), mask),
    )
    return documents.withColumn("text", F.coalesce(redacted, "text"))


def _detect_spans(text: Column, model: PiiModel) -> Column:
    def drop_nested(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return span["base"] | (i == 0) | (span["end"] > F.get(spans, i - 1)["end"])

        return F.filter(spans, should_keep)

    accepted = F.transform(
        F.filter(candidates(text), lambda span: span["base"] | model.accepts(span)),
        lambda span: span.dropFields("value", "before", "after", "generator"),
    )
    return let(
        sort_spans(accepted, lambda s: [s["start"], -s["end"], ~s["base"]]), drop_nested
    )


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        error_cost = (
            miss_cost * (probs[labels] < threshold).sum()
            + (probs[~labels] >= threshold).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(2, 19)), key=compute_cost)
