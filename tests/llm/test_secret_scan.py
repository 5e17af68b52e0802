"""Test secret scanning against reference regexes. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_single_jvm_stage,
    collect_column,
    create_corpus_df,
    load_sample_texts,
)
from tests.support import collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_TOKEN = "q7Zk2VxB9mWc4TfR8nLp3JdY6sHg"


def reference_base_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(documents_df, is_base):
    spans_per_document = collect_column(find_secrets(documents_df), "spans")
    return [
        [(s["kind"], s["start"], s["end"]) for s in row if s["base"] == is_base]
        for row in spans_per_document
    ]


def test_sample_corpus_findings_match_reference(spark, sample_data):
    result_df = queries.secret_findings(spark, str(sample_data / "sf0.01"))
    assert_single_jvm_stage(result_df)
    for row, text in zip(
        sorted(collect_tuples(result_df)),
        load_sample_texts(sample_data, "sf0.01"),
        strict=True,
    ):
        expected = [":".join(map(str, span)) for span in reference_base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected) for kind in BASE_KINDS
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert set(expected) <= set(row[5].split(",")) and bool(expected) == bool(
            row[5]
        )


def test_base_rules_match_reference_on_fuzzed_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = "token|PassWd|apikey|API_KEY|ſecret|=|:| |\"|'|AKIA|ZZZZ99|abcd|0123456789abcdef|😀|\n"
    texts = ["".join(rng.choices(fragments.split("|"), k=40)) for _ in range(300)]
    texts += EDGE_CASE_TEXTS + ["token=secret: abcdefgh", "é token=12345678 " * 3000]
    assert collect_secret_spans(create_corpus_df(spark, texts), True) == [
        reference_base_spans(text or "") for text in texts
    ]


def test_incremental_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdef"[: n % 6 + 1], k=8 + n)) for n in range(40)]
    entropy_df = create_corpus_df(spark, texts).withColumn(
        "peak", max_window_entropy(F.col("text"), "abcdef", 8)
    )
    expected = [
        max(entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert collect_column(entropy_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    non_secrets = [
        "123e4567-e89b-42d3-a456-556642440000",
        "https://docs.site.org/api/v2/quick_jumping-foxes/2024/with_lazy_dogs",
        "AbstractHTTPQuickWidgetFactoryImpl2",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "90817263545362718091827364",
        f"sha384-{RANDOM_TOKEN}",
        f"{RANDOM_TOKEN}EXAMPLE",
        alphabet,
    ]
    padded_token = "0" * 200 + RANDOM_TOKEN + "0" * 200
    actual = collect_secret_spans(
        create_corpus_df(spark, [padded_token, *non_secrets, *tokens]), False
    )
    assert actual[0] == [("entropy_base64", 0, len(padded_token))]
    assert actual[1 : len(non_secrets) + 1] == [[]] * len(non_secrets)
    assert sum(map(bool, actual[-200:])) >= 196


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    filler = "😀 wörd\n" * 300
    texts = [
        f"{filler}token={'9f' * 20} {filler}{RANDOM_TOKEN}",
        RANDOM_TOKEN + ".",
        None,
        "",
        "x",
    ]
    documents_df = create_corpus_df(spark, texts)
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [f"{filler}[SECRET] {filler}[SECRET]", "[SECRET].", None, "", "x"]
    assert collect_column(redacted_df, "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_secrets(create_corpus_df(spark, []))) == []
