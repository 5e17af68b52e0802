"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    collect_column,
    create_corpus_df,
    load_sample_texts,
)
from tests.support import assert_same_rows, get_executed_plan, collect_tuples
from ticketlake.llm import bloom, language_model, queries
from ticketlake.llm.corpus import step
from ticketlake.llm.language_model import LanguageModel, score, train


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]


def reference_base_columns(text, counts):
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((n + 0.1) / denominator) for n in token_counts),
    )


def chain_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(60):
        word_ids.append((3 * word_ids[-1] + rng.randrange(3)) % 50)
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def training_texts():
    return EDGE_CASE_TEXTS + [chain_text(seed) for seed in range(150)]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return train(create_corpus_df(spark, training_texts), shard_text_bytes=4000)


@pytest.fixture
def step_plans(monkeypatch):
    """Record the executed plan of each ``step`` call. Shuffle files are freed after each step."""
    plans = []

    def spy_step(df):
        plans.append(get_executed_plan(df))
        return step(df)

    monkeypatch.setattr(language_model, "step", spy_step)
    return plans


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    scale = bloom.QuantisationScale(2, 2.0)
    keys = np.arange(40_000, dtype=np.uint32)
    counts = np.append(
        np.random.default_rng(0).zipf(1.6, 20_000), np.zeros(20_000, np.int64)
    )
    filter_words = bloom.build_filter(keys, counts, scale)
    actual = bloom.read(
        filter_words,
        np.zeros(len(keys), int),
        np.full(len(keys), len(filter_words)),
        keys,
        scale,
    )
    expected = np.array(
        [count > 1 and 1 << int(count).bit_length() - 1 for count in counts]
    )
    assert (actual >= expected).all() and np.mean(actual > expected) < 0.02


def test_sample_corpus_matches_reference(spark, sample_data):
    texts = load_sample_texts(sample_data)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        t
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for t in tokens(text)
    )
    expected = [
        (doc_id, held_out[doc_id], n_tokens, n_known, counts.total(), base_score)
        for doc_id, text in enumerate(texts)
        for n_tokens, n_known, base_score in [reference_base_columns(text, counts)]
    ]
    actual = collect_tuples(
        queries.language_model_scores(spark, str(sample_data / "sf0.001"))
    )
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_scores_match_formula_on_quantised_counts(spark, model, training_texts):
    def iter_ngrams(text):
        padded = [None, *tokens(text)]
        for end in range(2, len(padded) + 1):
            yield [tuple(padded[end - n : end]) for n in (1, 2, 3) if n <= end]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    stats = model.statistics

    def get_stored_count(ngram):
        exact_count = counts[ngram]
        return (
            exact_count
            if len(ngram) == 1
            else exact_count > 0 and 1 << exact_count.bit_length() - 1
        )

    def compute_log_prob(unigram, *higher_order_ngrams):
        prob = (counts[unigram] + 0.1) / (stats.tokens + 0.1 * (stats.types + 1))
        for ngram, weight in zip(higher_order_ngrams, stats.weights):
            if context_count := get_stored_count(ngram[:-1]):
                interp_weight = weight * context_count / (context_count + 8)
                prob = (
                    interp_weight * get_stored_count(ngram) / context_count
                    + (1 - interp_weight) * prob
                )
        return math.log10(prob)

    texts = [chain_text(seed) for seed in range(1000, 1020)]
    expected = [
        sum(compute_log_prob(*ngrams) for ngrams in iter_ngrams(text)) for text in texts
    ]
    assert collect_column(
        score(create_corpus_df(spark, texts), model), "score"
    ) == pytest.approx(expected, rel=0.03)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_singleton_ngrams_increase_score(spark, broadcast_bytes):
    model = train(create_corpus_df(spark, ["a b c", "d b e", *["f g h i j k"] * 5]))
    # The first two texts differ only in a trigram, the last two only in bigrams.
    docs = create_corpus_df(spark, ["a b c", "a b e", "f a b j", "f b a j"])
    trigram, no_trigram, bigram, no_bigram = collect_column(
        score(docs, model, broadcast_bytes), "score"
    )
    assert trigram > no_trigram + 0.1 and bigram > no_bigram + 0.1


def test_unseen_fluent_text_beats_unigram_baseline_and_shuffled_text_does_not(
    spark, model
):
    fluent_text = chain_text(-5000)
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 61))
    fluent_row, shuffled_row = collect_sorted(
        score(create_corpus_df(spark, [fluent_text, shuffled_text]), model)
    )
    assert fluent_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert shuffled_row["score"] < fluent_row["base_score"] < 2 * fluent_row["score"]


def test_scores_match_with_and_without_broadcast(spark, model, training_texts):
    texts = EDGE_CASE_TEXTS + [
        "ONE σας unheard-of",
        "a" * 19_999,
        *map(chain_text, range(140, 160)),
    ]
    broadcast_rows = collect_tuples(score(create_corpus_df(spark, texts), model))
    assert sorted(
        collect_tuples(score(create_corpus_df(spark, texts), model, broadcast_bytes=0))
    ) == sorted(broadcast_rows)
    counts = Counter(token for text in training_texts for token in tokens(text))
    expected = [
        (doc_id, *reference_base_columns(text, counts))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([row[:4] for row in broadcast_rows], expected)


def test_training_shuffles_each_ngram_order_separately(spark, step_plans):
    train(create_corpus_df(spark, ["a b c"]), order=3)
    assert len(step_plans) == 3


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_batched_scoring_shuffles_each_text_once(
    spark, model, step_plans, monkeypatch, broadcast_bytes
):
    docs = step(
        create_corpus_df(spark, [*EDGE_CASE_TEXTS, *map(chain_text, range(130, 170))])
    )
    docs = step(docs.union(docs))
    expected = sorted(collect_tuples(score(docs, model)))
    step_plans.clear()
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", 100)
    assert sorted(collect_tuples(score(docs, model, broadcast_bytes))) == expected
    assert len(step_plans) == 3
    assert all(re.search(r"ReusedExchange \[[^]]*text#", plan) for plan in step_plans)


def test_unigram_model_score_equals_base_score(spark):
    docs = create_corpus_df(spark, EDGE_CASE_TEXTS)
    scored_df = score(docs, train(docs, order=1))
    assert collect_column(scored_df, "score") == collect_column(scored_df, "base_score")
    assert collect_column(scored_df, "n_known") == [
        len(tokens(text)) for text in EDGE_CASE_TEXTS
    ]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    docs = create_corpus_df(spark, [*EDGE_CASE_TEXTS, chain_text(0)])
    assert (loaded_model.statistics, loaded_model.size) == (
        model.statistics,
        model.size,
    )
    assert collect_sorted(score(docs, loaded_model)) == collect_sorted(
        score(docs, model)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_handles_empty_scoring_and_training_input(spark, model, broadcast_bytes):
    assert (
        collect_tuples(score(create_corpus_df(spark, []), model, broadcast_bytes)) == []
    )
    empty_model = train(create_corpus_df(spark, []))
    assert collect_tuples(
        score(create_corpus_df(spark, ["a b"]), empty_model, broadcast_bytes)
    ) == [(0, 3, 0, 0.0, 0.0)]
