"""Tests for DartMinHash, and for near-duplicate clustering against a brute-force comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_corpus_df,
    reference_components,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_tuples
from ticketlake.llm import near_duplicates, queries
from ticketlake.llm.darts import compute_signatures
from ticketlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from ticketlake.sources.literal import create_literal_df


def brute_force_classes(texts):
    def count_shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        starts = range(max(len(words) - 4, bool(words)))
        return Counter(tuple(words[start : start + 5]) for start in starts)

    counts = [count_shingles(text) for text in texts]

    def is_near_duplicate(a, b):
        overlap = sum(
            min(counts[a][s], counts[b][s]) for s in counts[a].keys() & counts[b].keys()
        )
        return overlap and 5 * overlap >= 4 * (
            counts[a].total() + counts[b].total() - overlap
        )

    pairs = combinations(range(len(texts)), 2)
    return reference_components(
        len(texts), [pair for pair in pairs if is_near_duplicate(*pair)]
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("elements, scale", [(1, 3.0), (40, 0.5), (3000, 20.0)])
def test_signatures_estimate_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.2, 1, (2, elements)) * scale
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    signature_a, signature_b = compute_signatures(
        np.repeat([0, 1], elements), element_ids, weights.ravel(), 4096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)
    unbatched_signatures = compute_signatures(
        np.zeros(elements, np.int64), element_ids[:elements], weights[0], 4096
    )
    assert (unbatched_signatures[0] == signature_a).all()


def test_sample_corpus_matches_brute_force(spark, sample_data):
    result_df = queries.near_duplicate_classes(spark, str(sample_data / "sf0.001"))
    expected = brute_force_classes(load_sample_texts(sample_data))
    assert sorted(collect_tuples(result_df)) == [
        (n, class_id, n == class_id) for n, class_id in enumerate(expected)
    ]
    assert len(set(expected)) < len(expected)


def test_groups_larger_than_block_size_match_brute_force(spark):
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    long_text_words = generate_text(3, 600).split()
    texts = (
        EDGE_CASE_TEXTS
        + [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(60)]
        + [base_text] * 30
    )
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(5, 40)]
    texts += [
        " ".join(long_text_words[start : start + 200]) for start in range(0, 400, 20)
    ]
    # Pairs exactly at the threshold, just below it, and differing only in shingle frequency.
    texts += [
        generate_text(4, 44),
        generate_text(4, 36),
        generate_text(44, 44),
        generate_text(44, 35),
        "ha " * 50,
        "ha " * 100,
    ]
    random.Random(0).shuffle(texts)
    result_df = find_duplicate_classes(
        create_corpus_df(spark, texts), SimilarityConfig(block_documents=8)
    )
    assert collect_column(result_df, "class_id") == brute_force_classes(texts)


def generate_revision_chain(seed, count):
    """Generate sliding-window texts, each a near duplicate of only its closest neighbours."""
    words = generate_text(seed, 60 + 3 * count).split()
    return [" ".join(words[3 * n : 3 * n + 60]) for n in range(count)]


def test_chained_group_with_two_dense_clusters_matches_brute_force(spark):
    chain = generate_revision_chain(1, 300)
    texts = [text for n, text in enumerate(chain) if n % 60 not in (30, 31)]
    texts += [
        f"{apply_random_edits(chain[end], n, n % 2)} v{n}"
        for end in (0, -1)
        for n in range(20)
    ]
    texts += [
        apply_random_edits(generate_text(2, 150), seed, 1 + seed % 5)
        for seed in range(20)
    ]
    random.Random(0).shuffle(texts)
    result_df = find_duplicate_classes(
        create_corpus_df(spark, texts), SimilarityConfig(block_documents=4)
    )
    assert collect_column(result_df, "class_id") == brute_force_classes(texts)


def test_long_chain_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare = near_duplicates._compared
    row_counts = []

    def spy_compare(members_df, *args):
        row_counts.append(members_df.count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compared", spy_compare)
    texts = generate_revision_chain(1, 2500)
    config = SimilarityConfig(block_documents=32)
    assert set(
        collect_column(
            find_duplicate_classes(create_corpus_df(spark, texts), config), "class_id"
        )
    ) == {0}
    assert sum(row_counts) < config.bands * len(texts)


def test_deduplication_preserves_columns_and_null_id_rows(spark):
    rows = [(5, "A b", "x")] * 2 + [
        (7, "a  B", "y"),
        (None, "a b", "z"),
        (8, None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, rows, "doc_id long, text string, a string")
    )
    assert Counter(collect_tuples(deduplicated_df)) == Counter(rows[:2] + rows[3:])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_duplicate_classes(create_corpus_df(spark, []))) == []


def test_too_few_bands_raises(spark):
    with pytest.raises(ValueError, match="too few bands"):
        find_duplicate_classes(create_corpus_df(spark, []), SimilarityConfig(bands=4))
