"""N-gram hashing, sharded count lookups and scoring for batches of texts.

Each n-gram is identified by a 64-bit hash whose upper 32 bits select its shard. Within a shard, a
unigram is stored with its full hash and an exact count. A higher-order n-gram is keyed by the
lower 32 bits, and its count is stored in the shard's Bloom filter.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    flatten_bytes,
    hash_words,
    mix64,
    lengths_to_offsets,
)
from ticketlake.llm.bloom import QuantisationScale, read

_END_TOKEN_HASH = GOLDEN_RATIO_64
_SMOOTHING_COUNT = 0.1
_MIN_CONTEXT_COUNT = 8


class ModelStatistics(NamedTuple):
    """Scoring parameters other than the counts. ``weights`` has one entry per order from 2 up."""

    shards: int
    scale: QuantisationScale
    tokens: int
    types: int
    weights: Sequence[float]


def hash_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the token offsets, validity mask and n-gram hashes for n from 1 to ``order``.

    The mask marks tokens that end a complete n-gram. Each text is followed by an end token, which
    also serves as the context of its first word.
    """
    words, word_counts = hash_words(pc.ascii_lower(texts))
    ngrams = tokens = np.insert(words, np.cumsum(word_counts), _END_TOKEN_HASH)
    offsets = lengths_to_offsets(word_counts + 1)
    is_complete = np.ones(len(tokens), bool)
    for n in range(1, order + 1):
        if n > 1:
            ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_RATIO_64 + tokens)
        if n > 2:
            is_complete = np.roll(is_complete, 1)
            is_complete[offsets[:-1]] = False
        yield offsets, is_complete, ngrams[is_complete]


def assign_shards(ngrams: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each n-gram. Shard ids are non-decreasing in the hash."""
    return (ngrams >> 32).view(np.int64) * num_shards >> 32


def split_by_shard(
    sorted_ngrams: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of sorted n-grams and the offsets of the shard boundaries."""
    shard_ids = assign_shards(sorted_ngrams, num_shards)
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], np.append(starts, len(shard_ids))


def key_dtype(n: int) -> type:
    """Return the dtype of the key that identifies an n-gram within its shard."""
    return np.uint64 if n == 1 else np.uint32


def unpack_numbers(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat array of ``dtype``."""
    return np.require(flatten_bytes(packed)[0].view(dtype), requirements="A")


def lookup_word_counts(
    keys: np.ndarray, counts: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Look up each word in the sorted ``keys`` and return its count, or 0 if it is missing."""
    if not keys.size:
        return np.zeros(len(words), np.int64)
    indices = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return np.where(keys[indices] == words, counts[indices].astype(np.int64), 0)


def lookup_bloom_counts(
    filters: np.ndarray,
    offsets: np.ndarray,
    ngrams: np.ndarray,
    scale: QuantisationScale,
) -> np.ndarray:
    """Look up each n-gram's quantised count in the concatenated Bloom filters of all shards."""
    shard_ids = assign_shards(ngrams, len(offsets) - 1)
    return read(
        filters,
        offsets[shard_ids],
        np.diff(offsets)[shard_ids],
        ngrams.astype(np.uint32),
        scale,
    )


def compute_scores(
    texts: pa.Array,
    model: ModelStatistics,
    lookup_counts: Callable[[int, np.ndarray], np.ndarray],
) -> dict[str, np.ndarray]:
    """Compute the score columns. ``lookup_counts(n, ngrams)`` receives sorted distinct n-grams."""
    for n, (offsets, is_complete, ngrams) in enumerate(
        hash_ngrams(texts, len(model.weights) + 1), 1
    ):
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        counts = np.zeros(len(is_complete))
        counts[is_complete] = lookup_counts(n, distinct)[inverse]
        if n == 1:
            probs = (counts + _SMOOTHING_COUNT) / (
                model.tokens + _SMOOTHING_COUNT * (model.types + 1)
            )
            columns = {
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(probs), offsets[:-1]),
            }
        else:
            # An n-gram cannot outnumber its (n-1)-grams, so capping removes most false positives.
            context_counts = np.roll(lower_order_counts, 1) * is_complete
            counts = np.minimum(counts, np.minimum(context_counts, lower_order_counts))
            weight = model.weights[n - 2] / (context_counts + _MIN_CONTEXT_COUNT)
            probs = weight * counts + (1 - weight * context_counts) * probs
        lower_order_counts = counts
    return columns | {"score": np.add.reduceat(np.log10(probs), offsets[:-1])}
