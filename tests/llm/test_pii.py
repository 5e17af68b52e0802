"""Test PII base rules against reference regexes and evaluate the model on held-out examples.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_jvm_stage,
    collect_column,
    create_corpus_df,
    load_sample_texts,
)
from tests.support import collect_dicts, collect_tuples
from ticketlake.llm import pii, queries
from ticketlake.llm.boosting import fit_boosted_trees, fit_platt_scaling, logistic
from ticketlake.llm.pii_examples import generate_labelled_examples
from ticketlake.sources.literal import create_literal_df


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * n, 10)) for n in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and checksum % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_model(spark)


def test_sample_corpus_findings_match_reference(spark, sample_data):
    result_df = queries.personal_data_findings(spark, str(sample_data / "sf0.01"))
    assert_single_jvm_stage(result_df)
    for row, text in zip(
        sorted(collect_tuples(result_df)),
        load_sample_texts(sample_data, "sf0.01"),
        strict=True,
    ):
        expected = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected) for kind in BASE_RULES
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert set(expected) <= set(row[6].split(","))
        assert bool(row[6]) == bool(expected or re.search("[0-9]{16}", text))


def test_base_rules_match_reference_on_fuzzed_and_edge_case_texts(spark, model):
    rng = random.Random(0)
    fragments = "a@b.c|_d|@|.|1.2|.255|.0256|.007|+4| |-|(0)|4111 1111 1111 1111|5551234|😀|x|\n"
    texts = ["".join(rng.choices(fragments.split("|"), k=20)) for _ in range(300)]
    texts += EDGE_CASE_TEXTS + [
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@b" + ".c" * 20_000,
        "é a@b.cd " * 2000,
    ]
    actual = collect_column(
        pii.find_pii(create_corpus_df(spark, texts), model), "spans"
    )
    actual = [
        [(s["kind"], s["start"], s["end"]) for s in row if s["base"]] for row in actual
    ]
    assert actual == [reference_base_spans(text or "") for text in texts]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    examples = collect_dicts(generate_labelled_examples(spark, 1000, seed=1))
    predictions = collect_column(
        pii.find_pii(create_corpus_df(spark, [e["text"] for e in examples]), model),
        "spans",
    )
    detected = [
        any(
            span["start"] <= true_span["start"] and true_span["end"] <= span["end"]
            for span in spans
        )
        for example, spans in zip(examples, predictions)
        for true_span in example["truth"]
    ]
    false_positives = [
        bool(spans)
        for example, spans in zip(examples, predictions)
        if not example["truth"]
    ]
    assert np.mean(detected) > 0.97 and np.mean(false_positives) < 0.04


def test_redaction_uses_format_and_context(spark, model):
    cases = {
        "Please call 4155550132 after five.": "Please call [PII] after five.",
        "Your order 4155550132 has shipped.": None,
        "She is on (415) 555-0132, or jo [at] mailhost [dot] org.": "She is on [PII], or [PII].",
        "Pay 4111 1111 1111 1111 12/27 now": "Pay [PII] 12/27 now",
        "His SSN is 219-09-9999.": "His SSN is [PII].",
        "IBAN: DE89 3704 0044 0532 0130 00, thanks": "IBAN: [PII], thanks",
        "Build 7F3ADE89370400440532013000 is out.": None,
        "From 1914-1918, about 16 000 000 people died; look at page 12 on 2024-03-01.": None,
        None: None,
    }
    documents_df = create_corpus_df(spark, cases)
    redacted_df = pii.redact_pii(documents_df, model)
    assert redacted_df.dtypes == documents_df.dtypes
    assert collect_column(redacted_df, "text") == [
        masked or text for text, masked in cases.items()
    ]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert pii.PiiModel.load(spark, str(tmp_path / "model")) == model


def test_boosted_trees_learn_interaction_and_sql_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = fit_boosted_trees(features, labels, rounds=10, depth=3)
    assert ((trees.margins(features) > 0) == labels).all()
    features_df = create_literal_df(
        spark, enumerate(features.tolist()), "doc_id long, x array<double>"
    )
    margins = collect_column(
        features_df.withColumn("margin", trees.margin(F.col("x"))), "margin"
    )
    assert margins == pytest.approx(trees.margins(features).tolist())


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < logistic(margins / 3 - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((1 / 3, -1), abs=0.05)


def test_empty_input_yields_no_findings_and_fails_training(spark, model):
    assert collect_tuples(pii.find_pii(create_corpus_df(spark, []), model)) == []
    with pytest.raises(ValueError, match="too few"):
        pii.train(generate_labelled_examples(spark, 0))
