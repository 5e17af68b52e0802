"""Weighted word shingles and exact pairwise similarity for small batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    expand_runs,
    hash_words,
    mix64,
)

MAX_TEXTS = 1 << 16

_MATRIX_CELLS = 1 << 22


class Shingles(NamedTuple):
    """The 48-bit hash and occurrence count of each distinct shingle per text, sorted by text."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray


def compute_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Compute the shingles of ``shingle_size`` lower-cased words in each text.

    A shorter text yields a single shingle, and a blank text yields none.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts can be shingled at once")
    hashes, counts = hash_words(pc.utf8_lower(texts))
    text_ids, positions = expand_runs(counts)
    padded_idx = np.arange(len(hashes)) + text_ids * shingle_size
    padded = np.zeros(len(hashes) + (len(counts) + 1) * shingle_size, np.uint64)
    padded[padded_idx] = hashes
    shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingle_hashes *= GOLDEN_RATIO_64
        shingle_hashes += padded[offset : offset + len(shingle_hashes)]
    starts = np.flatnonzero(positions <= np.maximum(counts - shingle_size, 0)[text_ids])
    entries = (
        text_ids[starts].view(np.uint64) << 48
        | mix64(shingle_hashes[padded_idx[starts]]) >> 16
    )
    entries, weights = np.unique(entries, return_counts=True)
    return Shingles((entries >> 48).view(np.int64), entries << 16 >> 16, weights)


def find_similar_pairs(
    texts: pa.Array, shingle_size: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts whose weighted Jaccard similarity is at least ``threshold``."""
    shingles = compute_shingles(texts, shingle_size)
    entry_idx, occurrence = expand_runs(shingles.weight)
    features = (
        shingles.shingle[entry_idx] + occurrence.view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(features)
    is_first = run_start_mask(features[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row = shingles.text[entry_idx[order[is_shared]]]
    column = np.cumsum(is_first[is_shared]) - 1

    # Each (shingle, occurrence) pair is a column, so the matrix product sums the minimum counts.
    overlap = np.zeros((len(texts), len(texts)))
    num_columns = column.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    for start in range(0, num_columns, chunk_size):
        low, high = np.searchsorted(column, [start, start + chunk_size])
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[row[low:high], column[low:high] - start] = 1
        overlap += incidence @ incidence.T
    sizes = np.bincount(shingles.text, shingles.weight, len(texts))
    overlap /= np.maximum(sizes[:, None] + sizes - overlap, 1)
    return np.nonzero(np.triu(overlap >= threshold, 1))
