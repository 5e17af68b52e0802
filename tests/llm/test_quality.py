"""Test quality signals against a Python reference and the label model against ground truth."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    collect_column,
    create_corpus_df,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_tuples
from ticketlake.llm import label_model, queries
from ticketlake.llm.quality import assess_quality, drop_low_quality

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_columns(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def assert_base_columns(actual, texts):
    expected = [reference_base_columns(text or "") for text in texts]
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in actual] == expected


def generate_corrupted_text(seed):
    """Return a list of synthetic, deliberately corrupted texts."""
    words = generate_text(seed, 80).split()
    return [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        "so on " * 60,
    ]


def test_sample_corpus_predictions_match_held_out_labels(spark, sample_data):
    actual = collect_sorted(
        queries.quality_verdicts(spark, str(sample_data / "sf0.01"))
    )
    assert_base_columns(actual, load_sample_texts(sample_data, "sf0.01"))
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    labels = pq.read_table(sample_data / "sf0.01" / "labels.parquet").to_pylist()
    eval_labels = [
        label for label in labels if not actual[label["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [
                actual[label["doc_id"]]["kept"] == label["quality"]
                for label in eval_labels
            ]
        )
        > 0.99
    )


def test_base_columns_match_reference_on_edge_cases_and_thresholds(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = EDGE_CASE_TEXTS + [
        "a a a a",
        "a b",
        "c a b",
        "x\n \nx\n \nx \r\n\nx",
        "<é>\x0b#\x1c|",
    ]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)] + [
        generate_text(0, 100_000)
    ]
    texts += [" ".join(unique_words[:n] + unique_words[:15]) for n in (44, 45)]
    assert_base_columns(
        collect_sorted(assess_quality(create_corpus_df(spark, texts, partitions=1))),
        texts,
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    votes = true_labels * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    model = label_model.fit(*np.unique(votes, axis=0, return_counts=True))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.8, *accuracies), abs=0.02
    )


def test_filter_tolerates_one_failed_rule_and_drops_low_quality_documents(spark):
    without_stop_words = " ".join(
        word for word in generate_text(1, 150).split() if len(word) > 4
    )
    texts = [
        without_stop_words,
        *(generate_text(n, 80) for n in range(9)),
        *generate_corrupted_text(1),
        *EDGE_CASE_TEXTS,
    ]
    documents_df = create_corpus_df(spark, texts)
    assert collect_sorted(assess_quality(documents_df))[0]["objections"] == [
        "stop_words"
    ]
    assert (
        collect_sorted(drop_low_quality(documents_df))
        == collect_sorted(documents_df)[:10]
    )


@pytest.mark.parametrize("good", [True, False])
def test_single_class_corpus_gets_uniform_predictions(spark, good):
    texts = [
        text
        for seed in range(30)
        for text in (
            [generate_text(seed, 80)] if good else generate_corrupted_text(seed)
        )
    ]
    assert set(
        collect_column(assess_quality(create_corpus_df(spark, texts)), "kept")
    ) == {good}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(assess_quality(create_corpus_df(spark, [])))
        == collect_tuples(drop_low_quality(create_corpus_df(spark, [])))
        == []
    )
