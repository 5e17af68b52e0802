"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Documents are split only if they are longer than a sequence. The pieces are hash-partitioned into
streams of bounded length, and each stream is packed independently, one piece at a time. The layout
depends only on the pieces, not on the input partitioning or on task retries.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.llm.arrays import expand_runs, mix64, lengths_to_offsets
from ticketlake.llm.corpus import hash_bucket, step, unique_column_name
from ticketlake.llm.tokenizer import Tokenizer, map_texts, pack_ids

CAPACITY = 4096


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into pieces of ``capacity`` tokens.

    Return ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its ``packed_ids`` as little-endian 32-bit integers. The last piece may be shorter. A null
    or empty text produces one piece with a single id.
    """

    def tokenize_and_split(tokenizer: Tokenizer, batch: pa.RecordBatch) -> dict:
        encoded = tokenizer.encode(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        row_idx, piece_idx = expand_runs(-(-token_counts // capacity))
        lengths = np.minimum(token_counts[row_idx] - piece_idx * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "packed_ids": pack_ids(ids, lengths_to_offsets(lengths)),
        }

    schema = "doc_id long, piece int, start long, length long, packed_ids binary"
    return map_texts(documents, tokenizer_path, tokenize_and_split, schema)


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    open_bins: int = 1024,
    stream_bins: int = 2048,
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Each stream fills about ``stream_bins`` sequences, with at most ``open_bins`` open at a time.
    It is packed both longest first and in pseudo-random order, and the layout with fewer sequences
    is kept. Sequence ids are not contiguous. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, other columns are preserved, and duplicate rows are packed separately. A length
    that is null, below 1 or above ``capacity`` raises an error.
    """
    pieces = step(pieces.drop("sequence_id", "offset"))
    total_tokens = pieces.agg(F.sum("length")).first()[0] or 0
    num_streams = max(1, math.ceil(total_tokens / (capacity * stream_bins)))
    stream_col = unique_column_name(pieces, "stream")
    tiebreakers = [("doc_id", "ascending"), ("piece", "ascending")]

    def pack_stream(rows: pa.Table) -> pa.Table:
        def pack_in_order(order: np.ndarray) -> np.ndarray:
            placements = np.empty((len(order), 2), np.int64)
            placements[order] = list(
                best_fit(lengths[order].tolist(), capacity, open_bins)
            )
            return placements

        lengths = rows["length"].fill_null(0).to_numpy()
        longest_first = pc.sort_indices(
            rows, [("length", "descending"), *tiebreakers]
        ).to_numpy()
        shuffled = longest_first[
            np.argsort(mix64(np.arange(len(rows), dtype=np.uint64)))
        ]
        placements = min(
            pack_in_order(longest_first),
            pack_in_order(shuffled),
            key=lambda layout: layout[:, 0].max(),
        )
        sequence_id = pa.array(
            placements[:, 0] * num_streams + rows[stream_col][0].as_py()
        )
        rows = rows.drop_columns(stream_col).append_column("sequence_id", sequence_id)
        return rows.append_column("offset", pa.array(placements[:, 1]))

    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    bucketed = pieces.withColumn(
        stream_col, hash_bucket(F.struct("doc_id", "piece"), num_streams)
    )
    return bucketed.groupBy(stream_col).applyInArrow(pack_stream, schema)


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``packed_ids`` per ``sequence_id``, with its ``doc_ids`` and piece ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "packed_ids"))
    )
    packed_ids = F.aggregate(
        pieces["packed_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed_pieces.groupBy("sequence_id").agg(
        packed_ids.alias("packed_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def best_fit(
    lengths: Iterable[int], capacity: int, open_bins: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin and offset of each item in order (Csirik and Johnson, 2001).

    Each item goes to the open bin with the least free space that fits it. If none fits, a new bin
    is opened, closing the fullest one first if ``open_bins`` are already open. Bit n of
    ``free_mask`` is set if an open bin has n free slots, so both searches find a lowest set bit.
    """
    free_mask, bins_by_free_space = 0, defaultdict(list)
    num_bins = num_open = 0

    def pop_best_fit_bin(min_space: int) -> tuple[int, int]:
        nonlocal free_mask, num_open
        fit_mask = free_mask >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        if len(bins_by_free_space[free_space]) == 1:
            free_mask ^= 1 << free_space
        num_open -= 1
        return bins_by_free_space[free_space].pop(), free_space

    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {capacity}"
            )
        if free_mask >> length:
            bin_id, free_space = pop_best_fit_bin(length)
        else:
            if num_open == open_bins and length < capacity:
                pop_best_fit_bin(1)
            bin_id, free_space, num_bins = num_bins, capacity, num_bins + 1
        yield bin_id, capacity - free_space
        if free_space > length:
            bins_by_free_space[free_space - length].append(bin_id)
            free_mask |= 1 << free_space - length
            num_open += 1
