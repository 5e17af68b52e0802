"""Per-task detection of repeated windows: select anchors, sort suffixes and extract matches.

A *window* is a fixed-length byte string. Its *anchor* is a substring (a minimizer) determined only
by the window's content, so equal windows have equal anchors at equal offsets. A *segment* is a run
of consecutive windows that share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ticketlake.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    hash_words,
    sliding_uint64,
    lengths_to_offsets,
)

CODE_BYTES = 6

_WINDOW_BATCH_SIZE = 1 << 16


def code_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hash each word of ``text`` to ``CODE_BYTES`` bytes, so windows have a fixed word count."""
    hashes, counts = hash_words(batch["text"])
    codes = hashes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].ravel()
    encoded = to_binary_array(codes, lengths_to_offsets(counts) * CODE_BYTES)
    return pa.record_batch({"doc_id": batch["doc_id"], "text": encoded})


def extract_segments(
    batch: pa.RecordBatch, window: int, anchor_size: int
) -> pa.RecordBatch:
    """Extract the segments of each ``text``, hashing the anchor (``key``) and content (``digest``).

    ``lead`` is the number of bytes before the anchor. Periodic text repeats a segment many times
    in a row; all copies after the first are collapsed into one that extends to the end of the last.
    """
    data, offsets = flatten_bytes(batch["text"])
    start, stop, anchor_pos = _find_anchored_runs(data, offsets, window, anchor_size)
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(stop + window - 1, offsets[row + 1])
    row, start, end, anchor_pos = (
        a[end - start >= window] for a in (row, start, end, anchor_pos)
    )

    content = data.tobytes()
    digest = _hash_slices(content, start, end)
    is_run_start = run_start_mask(digest) | run_start_mask(row)
    keep_idx = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    end = end[np.append(keep_idx, len(end))[1:] - 1]
    row, start, anchor_pos = row[keep_idx], start[keep_idx], anchor_pos[keep_idx]
    return pa.record_batch(
        {
            "key": _hash_slices(content, anchor_pos, anchor_pos + anchor_size),
            "digest": digest[keep_idx],
            "doc_id": batch["doc_id"].take(row),
            "start": (start - offsets[row]).astype(np.int32),
            "end": (end - offsets[row]).astype(np.int32),
            "lead": (anchor_pos - start).astype(np.int32),
        }
    )


def extract_word_runs(
    batch: pa.RecordBatch, num_words: int, window: int
) -> pa.RecordBatch:
    """Extract the spans of each ``text`` that overlap ``num_words`` words and are shorter than a window.

    A span extends from the last byte of its first word to the first byte of its last word, and is
    identified by two hashes. ``before`` and ``after`` hold the rest of those words and the adjacent
    whitespace, limited by the window size. Words are separated by ASCII whitespace.
    """
    data, offsets = flatten_bytes(batch["text"])
    is_word_byte = (data != 32) & (data - 9 > 4)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~mid_word[1:]) + 1

    end = starts[num_words - 1 :] + 1
    first_word = np.flatnonzero(end - ends[: len(end)] + 1 < window)
    row = np.searchsorted(offsets, starts[first_word], "right") - 1
    in_document = end[first_word] <= offsets[row + 1]
    first_word = first_word[in_document]
    row = row[in_document]
    start, end = ends[first_word] - 1, end[first_word]
    context_start = np.max(
        [np.append(0, ends)[first_word], offsets[row], end - window], axis=0
    )
    next_word_start = np.append(starts, len(data))[first_word + num_words]
    context_end = np.min([next_word_start, offsets[row + 1], start + window], axis=0)
    content = data.tobytes()

    def iter_slices(
        slice_starts: np.ndarray, slice_ends: np.ndarray
    ) -> Iterator[bytes]:
        return (
            content[a:b] for a, b in zip(slice_starts.tolist(), slice_ends.tolist())
        )

    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, iter_slices(start, end))), np.int64
    )
    return pa.record_batch(
        {
            "key": hashes[::2],
            "digest": hashes[1::2],
            "doc_id": batch["doc_id"].take(row),
            "start": (start - offsets[row]).astype(np.int32),
            "end": (end - offsets[row]).astype(np.int32),
            "before": pa.array(iter_slices(context_start, start), pa.binary()),
            "after": pa.array(iter_slices(end, context_end), pa.binary()),
        }
    )


def find_repeated_spans(
    segments: pa.Table, window: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the spans of windows that repeat among segments with the same ``key``.

    A window repeats if its longest previous factor is at least ``window`` bytes long. Unless
    ``keep_first`` is set, its longest next factor is checked as well.
    """
    # Duplicate input rows emit the same segments again; drop them so they do not count as repeats.
    new_key, new_digest = (
        run_start_mask(segments[name].to_numpy()) for name in ("key", "digest")
    )
    segments = segments.filter(new_key | new_digest)
    doc_id, start, lead = (
        segments[name].to_numpy() for name in ("doc_id", "start", "lead")
    )
    position = np.lexsort((start, doc_id)).argsort()
    repeats = np.zeros((len(segments), lead.max() + 3), np.int8)
    for shift, order, lcp in _build_suffix_arrays(segments, window):
        is_full_match = lcp >= window
        matched = np.flatnonzero(is_full_match | np.roll(is_full_match, -1))
        order = order[matched]
        lcp = (lcp * is_full_match)[matched]
        factor = longest_previous_factors(position[order], lcp)
        if not keep_first:
            factor = np.maximum(factor, longest_previous_factors(-position[order], lcp))
        repeats[order, shift + 1] = factor >= window

    row, shift = np.nonzero(np.diff(repeats))
    row = row[::2]
    min_shift = shift[::2]
    max_shift = shift[1::2] - 1
    anchor_pos = start[row] + lead[row]
    return pa.record_batch(
        {
            "doc_id": doc_id[row],
            "start": (anchor_pos - max_shift).astype(np.int32),
            "end": (anchor_pos - min_shift + window).astype(np.int32),
        }
    )


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest common prefix (LCP) with any that starts earlier.

    ``positions`` is a suffix array, and ``lcp`` holds each suffix's LCP with its predecessor there.
    The best earlier match is the previous or the next smaller position in suffix order
    (Crochemore and Ilie, 2008).
    """
    prev_match = _match_with_previous_smaller(positions, lcp)
    next_match = _match_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    return np.maximum(prev_match, next_match[::-1])


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    prev = np.arange(len(positions)) - 1
    match_len = lcp.copy()
    active = np.flatnonzero((match_len > 0) & (np.roll(positions, 1) > positions))
    while active.size:
        skipped = prev[active]
        match_len[active], prev[active] = (
            np.minimum(match_len[active], match_len[skipped]),
            prev[skipped],
        )
        active = active[
            (match_len[active] > 0) & (positions[prev[active]] > positions[active])
        ]
    return match_len


def _build_suffix_arrays(
    segments: pa.Table, window: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield suffix and LCP arrays for the suffixes starting 0, 1, 2, ... bytes before the anchors.

    Only the first array needs a comparison sort; each later one is induced from the previous one by
    a stable sort on one byte. A suffix is dropped once it no longer matches another up to the anchor.
    """
    data, offsets = flatten_bytes(segments["bytes"])
    key = segments["key"].to_numpy()
    lead = segments["lead"].to_numpy()
    anchor_pos = offsets[:-1] + lead
    order, lcp = _sort_suffixes(data, anchor_pos, offsets[1:] - anchor_pos, key, window)
    for shift in range(lead.max() + 1):
        if shift:
            symbol = data.take(anchor_pos[order] - shift, mode="clip").astype(np.int16)
            symbol[lead[order] < shift] = 256
            if (run_start_mask(symbol) & (lcp > 0)).any():
                permutation = np.argsort(
                    np.cumsum(lcp == 0) * 257 + symbol, kind="stable"
                )
                range_min = np.minimum.reduceat(np.append(lcp, 0), permutation + 1)
                lcp = np.roll(range_min, 1) * (lcp > 0)
                order = order[permutation]
                symbol = symbol[permutation]
            lcp = (lcp + 1) * ((lcp > 0) & ~run_start_mask(symbol) & (symbol < 256))
        matched = np.flatnonzero(lcp + np.roll(lcp, -1))
        order, lcp = order[matched], lcp[matched]
        yield shift, order, lcp


def _sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    key: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = sliding_window_view(np.append(data, np.zeros(window, np.uint8)), window)[
        starts
    ]
    prefixes *= np.arange(window) < lengths[:, None]
    columns = {
        "key": key,
        "head": to_binary_array(prefixes, window * np.arange(len(prefixes) + 1)),
        "length": lengths,
    }
    order = pc.sort_indices(
        pa.table(columns), [(name, "ascending") for name in columns]
    )
    order = order.to_numpy().astype(np.int64)
    prev = np.roll(order, 1)
    mismatches = prefixes[order] != prefixes[prev]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), window)
    lcp = np.minimum(lcp, np.minimum(lengths[order], lengths[prev]))
    return order, lcp * ~run_start_mask(key[order])


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> np.ndarray:
    """Return three rows: each run's first window, end window (exclusive) and anchor position."""
    runs = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        anchors = _find_minimizers(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            window,
            anchor_size,
        )
        is_run_start = run_start_mask(anchors)
        low, high = np.searchsorted(offsets, [batch_start, batch_start + len(anchors)])
        is_run_start[offsets[low:high] - batch_start] = True
        starts = np.flatnonzero(is_run_start)
        stops = np.append(starts[1:], len(anchors))
        runs.append(batch_start + np.stack([starts, stops, anchors[starts]]))
    return np.hstack(runs)


def _find_minimizers(data: np.ndarray, window: int, anchor_size: int) -> np.ndarray:
    """Return each window's leftmost anchor position whose first eight bytes have the lowest hash."""
    num_positions = len(data) - anchor_size + 1
    num_candidates = window - anchor_size + 1
    minima = (sliding_uint64(data)[:num_positions] ^ GOLDEN_RATIO_64) * GOLDEN_RATIO_64
    minima &= np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(num_positions, dtype=np.uint64)
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)


def _hash_slices(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (content[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)
