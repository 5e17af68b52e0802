"""Tests for repeated passage detection against a brute-force sliding-window count."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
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
from ticketlake.llm import queries
from ticketlake.llm.passages import cut_repeats, find_word_repeats, remove_repeats
from ticketlake.llm.suffixes import longest_previous_factors
from ticketlake.sources.literal import create_literal_df


def brute_force_cut_repeats(texts, min_bytes, keep_first):
    """Return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[i : i + min_bytes] for c in contents for i in range(len(c) - min_bytes + 1)
    )
    seen, results = set(), []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - min_bytes + 1):
            if counts[window := content[i : i + min_bytes]] > 1:
                if window in seen or not keep_first:
                    mask[i : i + min_bytes] = b"x" * min_bytes
                seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(content, mask) if not removed))
        )
    return results


def brute_force_word_spans(texts, min_words, keep_first):
    """Return each text's maximal word spans covered by repeated passages of ``min_words`` words."""
    contents = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        c[i : i + min_words] for c in contents for i in range(len(c) - min_words + 1)
    )
    seen, results = set(), []
    for content in contents:
        mask = bytearray(len(content))
        for i in range(len(content) - min_words + 1):
            if counts[window := content[i : i + min_words]] > 1:
                if window in seen or not keep_first:
                    mask[i : i + min_words] = b"x" * min_words
                seen.add(window)
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def collect_cut_results(df):
    return [
        ([tuple(s.values()) for s in row["spans"]], row["kept"])
        for row in collect_sorted(df)
    ]


def test_longest_previous_factors():
    text = "".join(random.Random(0).choices("ab", k=300)) + "a" * 40
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])

    def compute_lcp(a, b):
        return len(os.path.commonprefix([text[a:], text[b:]]))

    lcp = [0, *map(compute_lcp, suffix_array, suffix_array[1:])]
    expected = [
        max((compute_lcp(start, prev) for prev in range(start)), default=0)
        for start in suffix_array
    ]
    assert (
        longest_previous_factors(np.array(suffix_array), np.array(lcp)).tolist()
        == expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_data):
    texts = load_sample_texts(sample_data)
    word_stats = [
        (sum(end - start for start, end in spans), len(spans), bool(spans))
        for spans in brute_force_word_spans(texts, 51, keep_first=False)
    ]
    expected = [
        (
            n,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
            *word_stats[n],
        )
        for n, (spans, remaining_bytes) in enumerate(
            brute_force_cut_repeats(texts, 400, keep_first=False)
        )
        for n_bytes in [len(texts[n].encode())]
    ]
    assert (
        sorted(
            collect_tuples(
                queries.repeated_passages(spark, str(sample_data / "sf0.001"))
            )
        )
        == expected
    )


def test_reports_51_word_passage_below_byte_threshold(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in [("a", 51), ("b", 50)]
    )
    texts = [
        f"one {passage} two",
        passage.replace(" ", "\n"),
        f"x {short_passage}",
        f"y {short_passage}",
        None,
    ]
    create_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.repeated_passages(spark, str(tmp_path))
    word_stats = [(51, 1, True)] * 2 + [(0, 0, False)] * 3
    assert sorted(collect_tuples(report_df)) == [
        (n, len(content), 0, 0, hashlib.sha256(content).hexdigest(), *word_stats[n])
        for n, content in enumerate((text or "").encode() for text in texts)
    ]
    assert report_df.dtypes[5:] == [
        ("n_passage_words", "bigint"),
        ("n_passages", "bigint"),
        ("has_repeated_passage", "boolean"),
    ]


@pytest.mark.parametrize(
    "keep_first, bucket_segments", [(True, 3), (False, 3), (True, 8192)]
)
def test_periodic_shared_and_boundary_length_repeats_match_brute_force(
    spark, keep_first, bucket_segments
):
    rng = random.Random(1)
    passage = "".join(random.Random(2).choices("klmnopqrs", k=300))
    blocks = ["".join(rng.choices("ab\x00é", k=rng.randint(3, 25))) for _ in range(6)]
    texts = EDGE_CASE_TEXTS + [
        "ab" * 500,
        "abc" * 14,
        "z" * 40,
        "y" * 41,
        generate_text(0, 15_000),
        passage,
    ]
    texts += ["".join(rng.choices(blocks, k=rng.randrange(12))) for _ in range(60)]
    texts += [f"{n}<{passage[n : n + 38 + n % 5]}>{n}" for n in range(0, 250, 7)]
    texts += [
        f"{generate_text(n, 3)} {passage[:90]} {generate_text(-n, 3)}"
        for n in range(1, 30)
    ]
    # These two halves would match only if a match could cross a document boundary.
    texts += [
        generate_text(99, 20)[:30],
        generate_text(99, 20)[30:60],
        generate_text(99, 20),
    ]
    options = {
        "min_bytes": 40,
        "keep_first": keep_first,
        "bucket_segments": bucket_segments,
    }
    actual = collect_cut_results(cut_repeats(create_corpus_df(spark, texts), **options))
    assert actual == brute_force_cut_repeats(texts, 40, keep_first)


def test_removes_repeats_meeting_word_or_byte_threshold(spark):
    rng = random.Random(3)
    fragments = ["a ", "b ", "é\n", "ab", " ", "abbabaabab"]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(120)),
    ]
    seen, expected = set(), []
    for content in map(str.encode, texts):
        mask = bytearray(len(content))
        for start, end in itertools.combinations(range(len(content) + 1), 2):
            substring = content[start:end]
            if substring in seen and (
                len(substring) >= 24 or len(substring.split()) >= 5
            ):
                mask[start:end] = b"x" * len(substring)
            seen.add(substring)
        expected.append([match.span() for match in re.finditer(b"x+", mask)])
    actual = collect_cut_results(
        cut_repeats(create_corpus_df(spark, texts), min_bytes=24, min_words=5)
    )
    assert [spans for spans, _ in actual] == expected


@pytest.mark.parametrize(
    "size, keep_first, bucket_segments", [(3, True, 8192), (9, False, 3)]
)
def test_word_repeats_match_brute_force(spark, size, keep_first, bucket_segments):
    rng = random.Random(4)
    blocks = [generate_text(n, rng.randint(1, 2 * size)) for n in range(12)]
    texts = EDGE_CASE_TEXTS + ["a " * size, "b " * (size + 1), "c d " * 300]
    texts += [" \n".join(rng.choices(blocks, k=rng.randrange(5))) for _ in range(40)]
    # Use enough distinct neighbouring words that some of their encodings share a prefix or suffix.
    texts += [
        f"p{n} {generate_text(20 + n % 2, size - n % 2)}\tq{n}" for n in range(400)
    ]
    result_df = find_word_repeats(
        create_corpus_df(spark, texts), size, keep_first, bucket_segments
    )
    spans_by_doc = {
        row["doc_id"]: [tuple(s.values()) for s in row["word_spans"]]
        for row in collect_sorted(result_df)
    }
    expected = brute_force_word_spans(texts, size, keep_first)
    assert spans_by_doc == {n: spans for n, spans in enumerate(expected) if spans}


@pytest.mark.parametrize("texts", [[], [None, "", " " * 500, " " * 500]])
def test_empty_or_blank_input_has_no_word_repeats(spark, texts):
    assert collect_tuples(find_word_repeats(create_corpus_df(spark, texts))) == []


def test_removal_preserves_first_occurrence_schema_and_utf8_boundaries(spark):
    passage = generate_text(1, 30)
    docs = create_corpus_df(
        spark, [f"ä{passage}é", f"xĤ{passage}èy", f"ä{passage}é", None, "other"]
    )
    cleaned_df = remove_repeats(docs, min_bytes=50)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_column(cleaned_df, "text") == [
        f"ä{passage}é",
        "xy",
        "",
        None,
        "other",
    ]


def test_duplicate_rows_with_same_id_do_not_self_match(spark):
    rows = [(1, generate_text(1, 99))] * 2 + [(None, generate_text(1, 99))]
    rows += [
        (n, f"{generate_text(n, 70)}|{generate_text(1, 99)[n : n + 250]}|")
        for n in range(2, 400, 60)
    ]
    docs = create_literal_df(spark, rows, "doc_id long, text string")
    cleaned_df = remove_repeats(docs, keep_first=False)
    assert Counter(collect_tuples(cleaned_df)) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cut_repeats(create_corpus_df(spark, []))) == []
