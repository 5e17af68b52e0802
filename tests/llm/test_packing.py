"""Tests for best-fit packing against a linear scan of open bins, and for sequence round trips."""

import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
import tokenizers
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    load_sample_texts,
)
from tests.support import collect_dicts, collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.packing import best_fit, split_into_pieces, pack, build_sequences
from ticketlake.llm.tokenizer import get_tokenizer_path
from ticketlake.sources.literal import create_literal_df

PIECE_SCHEMA = "doc_id long, piece int, length long, stream string, offset string"


def reference_token_ids(texts):
    tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def count_gapless_sequences(packed_pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_best_fit_selects_tightest_bin_and_closes_fullest(open_bins):
    lengths = random.Random(open_bins).choices(range(1, 41), k=500)
    remaining_capacities = []
    for length, (_, offset) in zip(
        lengths, best_fit(lengths, 40, open_bins), strict=True
    ):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=40,
        )
        assert offset == 40 - remaining
        if remaining < 40:
            remaining_capacities.remove(remaining)
        elif len(remaining_capacities) == open_bins and length < 40:
            remaining_capacities.remove(min(remaining_capacities))
        remaining_capacities += [remaining - length] * (remaining > length)


def test_sample_corpus_matches_reference(spark, sample_data):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
        )
        for doc_id, ids in enumerate(
            reference_token_ids(load_sample_texts(sample_data))
        )
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    packed_pieces = collect_dicts(
        queries.sequence_layout(spark, str(sample_data / "sf0.001"))
    )
    assert sorted(tuple(piece.values())[:5] for piece in packed_pieces) == expected
    min_sequences = math.ceil(sum(piece["length"] for piece in packed_pieces) / 4096)
    assert count_gapless_sequences(packed_pieces, 4096) <= min_sequences + 1


def test_sequences_preserve_all_token_ids(spark):
    texts = EDGE_CASE_TEXTS + [
        "a " * 31,
        "a " * 32,
        *(generate_text(n, n) for n in range(40)),
    ]
    pieces_df = split_into_pieces(
        create_corpus_df(spark, texts),
        get_tokenizer_path(queries.TOKENIZER_FILENAME),
        1,
        capacity=32,
    )
    actual = []
    for sequence in collect_dicts(
        build_sequences(pack(pieces_df, capacity=32, open_bins=4, stream_bins=20))
    ):
        ids = [
            token_id for (token_id,) in struct.iter_unpack("<I", sequence["packed_ids"])
        ]
        assert len(ids) == sum(sequence["lengths"]) <= 32
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            actual.append((doc_id, ids[:length]))
            del ids[:length]
    encoded_docs = enumerate(reference_token_ids(texts))
    expected = [
        (n, ids[start : start + 32])
        for n, ids in encoded_docs
        for start in range(0, len(ids), 32)
    ]
    assert sorted(actual) == sorted(expected)


def test_packing_is_efficient_and_independent_of_partitioning(spark):
    rows = [(n, 0, (45, 55)[n % 2], "own", "old") for n in range(600)]
    rows += [(None, 0, 5, "own", "")] * 2
    pieces_df = create_literal_df(spark, rows, PIECE_SCHEMA)
    single_partition_rows, multi_partition_rows = (
        collect_dicts(pack(pieces_df.repartition(n), 100, 16, 100)) for n in (1, 7)
    )
    assert sorted(single_partition_rows, key=str) == sorted(
        multi_partition_rows, key=str
    )
    assert [piece["stream"] for piece in single_partition_rows] == ["own"] * 602
    assert count_gapless_sequences(single_partition_rows, 100) < 330


@pytest.mark.parametrize("length", [None, 101])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(PythonException, match="does not suit"):
        pack(
            create_literal_df(spark, [(1, 0, length, "", "")], PIECE_SCHEMA),
            capacity=100,
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            pack(
                split_into_pieces(
                    create_corpus_df(spark, []),
                    get_tokenizer_path(queries.TOKENIZER_FILENAME),
                    1,
                )
            )
        )
        == []
    )
