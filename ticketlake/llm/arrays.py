"""NumPy and Arrow building blocks for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of some consecutive runs, its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to ``max_bytes`` of ``text``, or one longer text, to bound task memory."""
    for batch in batches:
        _, offsets = flatten_bytes(batch["text"])
        start = 0
        while start < len(batch):
            stop = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            stop = min(max(stop, start + 1), start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets that divide them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each run of ``items`` between two consecutive offsets."""
    bounds = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    buffers = [None, bounds, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``data`` as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and each text's number of words.

    Words are separated by ASCII white space.
    """
    data, offsets = flatten_bytes(texts)
    filled = (data != 32) & (data - 9 > 4)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = filled[:-1] & filled[1:]
    joined[offsets] = False
    starts = np.flatnonzero(filled & ~joined[:-1])
    lengths = np.flatnonzero(filled & ~joined[1:]) + 1 - starts

    eight = sliding_uint64(data)
    hashes = mix64(eight[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    if (longer := np.flatnonzero(lengths > 8)).size:
        further = (lengths[longer] - 1) // 8
        word, place = expand_runs(further)
        word, skipped = longer[word], 8 * (place + 1)
        parts = (
            eight[starts[word] + skipped]
            & _BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        parts = mix64(mix64(parts) + skipped.view(np.uint64))
        hashes[longer] += np.add.reduceat(parts, lengths_to_offsets(further)[:-1])
    return mix64(hashes), np.diff(np.searchsorted(starts, offsets))


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the least node that the edges ``(left, right)`` join it to."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
