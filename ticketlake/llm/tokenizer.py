"""Encoding texts to BPE token ids and decoding them, through a tokenization automaton.

The merges of a ``tokenizer.json`` are compiled once and broadcast; the tables depend on the
vocabulary alone, about 20 MB for 50,000 tokens. A task splits its texts into words, runs each
distinct word through the automaton, and lays the results out again.
"""

import functools
import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
)
from ticketlake.llm.automaton import Automaton, compile_automaton
from ticketlake.llm.corpus import select_texts

# The settings of tokenizers that lower-case a text and keep only its words, numbers and signs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Byte-level vocabularies write a printable byte as itself, and the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 256)
)

_ID_LIST_TYPE = pa.list_(pa.int32())
_SLICE_BYTES = 6 << 20
_WORD_BATCH_SIZE = 1 << 14


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row ``doc_id`` and ``ids``; a null or empty text has none.

    No special token is added, but one that is written out in a text gets its id. Truncation and
    padding are not applied. Executors need no access to ``tokenizer_path``.
    """

    def encoded(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "ids": tokenizer.encode(batch["text"])}

    return map_texts(documents, tokenizer_path, encoded, "doc_id long, ids array<int>")


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per row of ``doc_id`` and ``ids``, ``doc_id`` and the decoded ``text``.

    Special tokens are kept, null and unknown ids are skipped, and a null list gives an empty text.
    """
    compiled = rows.sparkSession.sparkContext.broadcast(
        compile_tokenizer(tokenizer_path)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(**compiled.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch[0], "text": tokenizer.decode(batch[1])}
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    encoded = rows.select(F.col("doc_id").cast("long"), ids)
    return encoded.mapInArrow(run, "doc_id long, text string")


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encode`` and ``decode`` in one pass: ``doc_id``, ``packed_ids`` and ``decoded``."""

    def both(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"])
        packed = pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
        return {
            "doc_id": batch["doc_id"],
            "packed_ids": packed,
            "decoded": tokenizer.decode(ids),
        }

    schema = "doc_id long, packed_ids binary, decoded string"
    return map_texts(documents, tokenizer_path, both, schema)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as binaries of little-endian unsigned 32-bit integers."""
    return to_binary_array(ids.astype("<u4"), offsets.astype(np.int64))


def map_texts(
    documents: DataFrame,
    tokenizer_path: str,
    columns: Callable[["Tokenizer", pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Apply ``columns(tokenizer, batch)`` to batches of ``doc_id`` and ``text``."""
    compiled = documents.sparkSession.sparkContext.broadcast(
        compile_tokenizer(tokenizer_path)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(**compiled.value)
        for batch in split_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(columns(tokenizer, batch))

    return select_texts(documents).mapInArrow(run, schema)


@functools.lru_cache(maxsize=2)
def compile_tokenizer(path: str) -> dict:
    """The arguments of ``Tokenizer`` for a byte-level BPE file, as plain data."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    model = settings.pop("model")
    added = settings.pop("added_tokens")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(settings["normalizer"]),
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(settings["pre_tokenizer"])
        or (settings["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or any(token[flag] for token in added for flag in flags)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocabulary = model["vocab"]
    word_end = model["end_of_word_suffix"] or ""
    letters = [
        chr(code) for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
    ]
    letters += [letter + word_end for letter in letters if word_end]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    special = {token["content"]: token["id"] for token in added}
    names = {number: token for token, number in (vocabulary | special).items()}
    return {
        "tables": vars(
            compile_automaton([vocabulary[letter] for letter in letters], merges)
        ),
        "labels": [names.get(number) for number in range(max(names) + 1)],
        "special": special,
        "marks_ends": bool(word_end),
        "settings": settings,
    }


class Tokenizer:
    """A compiled tokenizer that works on Arrow arrays, inside a task."""

    def __init__(
        self,
        tables: dict,
        labels: list,
        special: dict,
        marks_ends: bool,
        settings: dict,
    ):
        self._automaton = Automaton(**tables)
        self._special = special
        self._marks_ends = marks_ends
        longest_first = sorted(special, key=len, reverse=True)
        self._special_pattern = "|".join(map(re.escape, longest_first)) or r"[^\s\S]"
        # Only the library's normaliser and word splitter are used; it is given no merges.
        empty = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        rules = tokenizers.Tokenizer.from_str(json.dumps(settings | empty))
        self._normalizer = rules.normalizer
        self._splitter = rules.pre_tokenizer
        self._keeps_only_words = settings["normalizer"] == {
            "type": "Sequence",
            "normalizers": _WORD_NORMALIZERS,
        } and settings["pre_tokenizer"] == {
            "type": "Sequence",
            "pretokenizers": _WORD_SPLITTERS,
        }
        self._decodes_bytes = bool(settings["decoder"])
        if self._decodes_bytes:
            labels = [
                name if name in special else name and _token_to_bytes(name)
                for name in labels
            ]
        self._labels = pa.array([*labels, None], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if not self._keeps_only_words:
            return self._encode_any(texts)
        chunks = pc.ascii_split_whitespace(texts)
        coded = chunks.values.dictionary_encode()
        # Below U+0300 normalising changes nothing, and every Unicode version agrees on the rest.
        unusual = rf"[^\x00-\x{{2FF}}]|{self._special_pattern}"
        unusual = pc.match_substring_regex(coded.dictionary, unusual)
        latin = self._encode_latin(coded.dictionary.filter(pc.invert(unusual)))
        ids = pa.concat_arrays(
            [latin, self._encode_any(coded.dictionary.filter(unusual))]
        )
        places = pc.rank(unusual, tiebreaker="first").to_numpy() - 1
        return _concat_lists(ids.take(places[coded.indices.to_numpy()]), chunks.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The labels of the arcs, as bytes if the tokenizer has a decoder, else between spaces."""
        numbers = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        labels = self._labels.take(np.minimum(numbers, len(self._labels) - 1))
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if labels.null_count:
            offsets = lengths_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        paths = pa.LargeListArray.from_arrays(offsets, labels.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(paths, b" ").view(pa.string())
        spelled = pc.binary_join(paths, b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in spelled], pa.string()
        )

    def _encode_latin(self, chunks: pa.Array) -> pa.ListArray:
        """Split all chunks with one search, in which a space marks the end of each."""
        joined = " ".join([*chunks.to_numpy(zero_copy_only=False), ""]).lower()
        found = pa.array(regex.findall(f" |{_WORD_PATTERN}", joined), pa.string())
        is_word = pc.not_equal(found, " ")
        ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = np.append(0, ends - np.arange(len(ends)))
        return _concat_lists(self._encode_words(found.filter(is_word)), offsets)

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        words, parts, offsets = [], [], [0]
        special = {token: place for place, token in enumerate(self._special)}
        for text in texts.to_pylist():
            for part in filter(None, re.split(f"({self._special_pattern})", text)):
                if part in special:
                    parts.append(special[part])
                    continue
                normal = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._splitter.pre_tokenize_str(normal):
                    parts.append(len(special) + len(words))
                    words.append(_token_to_bytes(word))
            offsets.append(len(parts))
        special_ids = pa.array(
            [[number] for number in self._special.values()], _ID_LIST_TYPE
        )
        ids = pa.concat_arrays(
            [special_ids, self._encode_words(pa.array(words, pa.binary()))]
        )
        return _concat_lists(ids.take(pa.array(parts, pa.int64())), offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        coded = words.dictionary_encode()
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for first in range(0, len(coded.dictionary), _WORD_BATCH_SIZE):
            data, offsets = flatten_bytes(
                coded.dictionary.slice(first, _WORD_BATCH_SIZE)
            )
            symbols = data.astype(np.int16)
            symbols[offsets[1:] - 1] += 256 * self._marks_ends
            ids, bounds = self._automaton.encode(symbols, offsets)
            encoded.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids))
        return pa.concat_arrays(encoded).take(coded.indices)


def _concat_lists(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray | list
) -> pa.ListArray:
    """Concatenate the lists between each two consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _token_to_bytes(written: str) -> bytes:
    return written.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
