"""Test the tokenization automaton against sequential BPE merges and the ``tokenizers`` library."""

import hashlib
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    create_corpus_df,
    load_sample_texts,
)
from tests.support import collect_tuples
from ticketlake.llm import queries
from ticketlake.llm.arrays import lengths_to_offsets
from ticketlake.llm.automaton import compile_automaton
from ticketlake.llm.tokenizer import (
    Tokenizer,
    compile_tokenizer,
    decode,
    encode,
    get_tokenizer_path,
)
from ticketlake.sources.literal import create_literal_df

TOKENIZER_EDGE_CASES = [
    "It's THEY'RE ''ll 'S !'t 12³4 İstanbul ǅ ΟΔΟΣ é ́x ﬁ 한글 하",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "no break\u0085next\x1cfile line​zero﻿mark",
    "!" * 3000 + " " + "ab" * 2000,
]


def apply_merges_sequentially(word, merges):
    for left, right, merged in merges:
        result = []
        for token in word:
            if result and (result[-1], token) == (left, right):
                result[-1] = merged
            else:
                result.append(token)
        word = result
    return word


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_merges_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 14:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    automaton = compile_automaton([0, 1], merges)
    ids, offsets = automaton.encode(
        np.concatenate(words), lengths_to_offsets(list(map(len, words)))
    )
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [apply_merges_sequentially(word, merges) for word in words]


def test_encode_matches_reference_for_common_characters_in_multiple_positions():
    path = get_tokenizer_path(queries.TOKENIZER_FILENAME)
    code_points = [*range(0x600), *range(0x1E00, 0x2200), *range(0x10000, 0x20000, 97)]
    texts = [f"a{chr(code)}b {chr(code) * 2}!1{chr(code)}'s" for code in code_points]
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Tokenizer(**compile_tokenizer(path)).encode(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = get_tokenizer_path(name)
    texts = EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    encoded_df = encode(create_corpus_df(spark, texts, partitions=8), path)
    assert collect_column(encoded_df, "ids") == expected_ids
    expected_texts = reference_tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert collect_column(decode(encoded_df, path), "text") == expected_texts


def test_decode_skips_null_and_out_of_range_ids(spark):
    rows = [(0, [None, 0, -5, 999_999, 1]), (1, None), (2, [])]
    ids_df = create_literal_df(spark, rows, "doc_id long, ids array<int>")
    assert collect_column(
        decode(ids_df, get_tokenizer_path(queries.TOKENIZER_FILENAME)), "text"
    ) == ['! "', "", ""]


def test_sample_corpus_round_trip_matches_reference(spark, sample_data):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(queries.TOKENIZER_FILENAME)
    )
    expected = []
    for doc_id, text in enumerate(load_sample_texts(sample_data)):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        sorted(
            collect_tuples(
                queries.token_round_trip(spark, str(sample_data / "sf0.001"))
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            encode(
                create_corpus_df(spark, []),
                get_tokenizer_path(queries.TOKENIZER_FILENAME),
            )
        )
        == []
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    word_level_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"a": 0}, unk_token="a")
    )
    (tmp_path / "other.json").write_text(word_level_tokenizer.to_str())
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        compile_tokenizer(str(tmp_path / "other.json"))
