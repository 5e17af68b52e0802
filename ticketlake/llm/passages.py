"""Remove repeated passages using longest-previous-factor arrays over a partitioned suffix array.

A suffix array of the whole corpus would be many times its size. Only suffixes that share an anchor
(see ``suffixes``) can share a window, so the array is built in buckets, one per anchor:

1. Texts are split into segments, and only their hashes and positions are shuffled.
2. Identical segments are deduplicated to their first occurrence before the shuffle, regardless of
   how many there are. They are identified by two 64-bit hashes.
3. If an anchor has several distinct segments, their bytes are fetched and their suffixes sorted.
   An oversized bucket is split using a longer anchor, repeatedly if necessary, until the anchor
   covers the whole window and step 2 leaves a single segment.

Passages that have enough words but are shorter than a window are hashed whole and enter at step 2.
To find word-level repeats, the same steps run over texts with each word replaced by a code.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import split_batches
from ticketlake.llm.corpus import hint_shuffle_hash, step, unique_column_name
from ticketlake.llm.spans import between, let, merge_spans
from ticketlake.llm.suffixes import (
    CODE_BYTES,
    code_words,
    extract_segments,
    extract_word_runs,
    find_repeated_spans,
)

MIN_BYTES = 400
MIN_WORDS = 51
BUCKET_SEGMENTS = 8192

_SEGMENT_SCHEMA = "key long, digest long, doc_id long, start int, end int, lead int"
_SPAN_SCHEMA = "doc_id long, start int, end int"
_WORD_RUN_SCHEMA = f"key long, digest long, {_SPAN_SCHEMA}, before binary, after binary"
_POSITION_COLUMNS = ["doc_id", "start"]
_SPLIT_FACTOR = 8
_SEGMENTS_PER_BATCH = 8192


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_segments: int = BUCKET_SEGMENTS,
    min_words: int | None = None,
) -> DataFrame:
    """Return the UTF-8 byte ``spans`` to remove for each ``doc_id`` that has repeats.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. If ``keep_first`` is false,
    any other occurrence counts. Occurrences may overlap, never cross documents, and are matched
    against the original input. Spans are maximal and sorted. ``bucket_segments`` limits memory per
    task and does not affect the result.

    If ``min_words`` is set, shorter substrings also count if they have that many words, delimited
    by ASCII whitespace.
    """
    if min_bytes < 8 or bucket_segments < 1:
        raise ValueError("min_bytes must be at least 8 and bucket_segments at least 1")
    if min_words is not None and min_words < 2:
        raise ValueError("min_words must be at least 2")
    anchor_size = max(8, min_bytes // 4)
    content = _as_bytes(documents).filter(F.col("doc_id").isNotNull())

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extract_segments(batch, min_bytes, anchor_size)
            for batch in split_batches(batches, 2 << 20)
        )

    segments = content.mapInArrow(segment_batches, _SEGMENT_SCHEMA)
    num_offsets = min_bytes - anchor_size + 1
    span_dfs = []
    if min_words:
        segments = segments.unionByName(
            _find_short_passages(content, min_words, min_bytes)
        )
    parts = None
    while True:
        segments = _filter_shared_anchors(segments)
        distinct = _deduplicate_segments(segments)
        span_dfs.append(_find_duplicate_spans(segments, distinct, keep_first))
        candidates = distinct.filter(F.col("rivals") > 1)
        if parts is None:
            with_bytes = step(_with_segment_bytes(candidates, content))
        else:
            with_bytes = step(
                candidates.join(
                    parts.select(*_POSITION_COLUMNS, "bytes"), _POSITION_COLUMNS
                )
            )
        is_oversized = F.col("rivals") > bucket_segments
        span_dfs.append(
            _find_spans_by_sorting(
                with_bytes.filter(~is_oversized), min_bytes, keep_first
            )
        )
        if with_bytes.filter(is_oversized).isEmpty():
            break
        num_offsets = -(-num_offsets // _SPLIT_FACTOR)
        parts = _split_segments(with_bytes.filter(is_oversized), min_bytes, num_offsets)
        segments = parts.drop("bytes")
    spans_by_doc = reduce(DataFrame.unionByName, span_dfs).groupBy("doc_id")
    aggregated = spans_by_doc.agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return step(aggregated.select("doc_id", merge_spans(F.col("spans")).alias("spans")))


def find_word_repeats(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    keep_first: bool = True,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Return the ``word_spans`` covered by repeated passages for each ``doc_id`` that has any.

    This is the word-level version of ``find_repeats``. A passage needs ``min_words`` words,
    regardless of their length or the ASCII whitespace between them. Spans use zero-based word
    indices.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(code_words, split_batches(batches, 2 << 20))

    def to_word_span(span: Column) -> Column:
        # Codes of different words can share leading or trailing bytes, so round inwards.
        bounds = F.ceil(span["start"] / CODE_BYTES), F.floor(span["end"] / CODE_BYTES)
        start, end = (bound.cast("int") for bound in bounds)
        return F.struct(start.alias("start"), end.alias("end"))

    encoded = _as_bytes(documents).mapInArrow(
        encode_batches, "doc_id long, text binary"
    )
    repeats = find_repeats(encoded, min_words * CODE_BYTES, keep_first, bucket_segments)
    return repeats.select(
        "doc_id", F.transform("spans", to_word_span).alias("word_spans")
    )


def cut_repeats(documents: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    Accepts the options of ``find_repeats``. A null or short text has no spans. Spans are removed
    at byte boundaries, so ``kept`` may contain partial UTF-8 characters.
    """
    repeats = hint_shuffle_hash(find_repeats(documents, **options))
    joined = _as_bytes(documents).join(repeats, "doc_id", "left")
    spans = F.coalesce("spans", F.array())
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(_kept_pieces(spans), "").cast("binary").alias("kept"),
    )


def remove_repeats(documents: DataFrame, **options) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows and columns of ``documents``.

    Accepts the options of ``find_repeats``. Partially removed characters are dropped entirely.
    Nulls and texts without repeats are unchanged; a text made up only of repeats becomes empty.
    """
    spans_col = unique_column_name(documents, "spans")
    repeats = hint_shuffle_hash(
        find_repeats(documents, **options).withColumnRenamed("spans", spans_col)
    )

    def trim_partial_chars(piece: Column) -> Column:
        trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
        return F.coalesce(F.try_validate_utf8(piece), trimmed)

    cleaned = F.array_join(
        F.transform(_kept_pieces(F.col(spans_col)), trim_partial_chars), ""
    )
    joined = documents.join(repeats, documents["doc_id"] == repeats["doc_id"], "left")
    return (
        joined.drop(repeats["doc_id"])
        .withColumn("text", F.coalesce(cleaned, "text"))
        .drop(spans_col)
    )


def _as_bytes(documents: DataFrame) -> DataFrame:
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col("doc_id").cast("long"), content.alias("text"))


def _kept_pieces(spans: Column) -> Column:
    def slice_gaps(content: Column) -> Column:
        return between(
            spans,
            F.length(content),
            lambda start, end: _slice_bytes(content, start, end).cast("string"),
        )

    return let(F.col("text").cast("binary"), slice_gaps)


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, start + 1, end - start)


def _find_short_passages(
    content: DataFrame, min_words: int, window_size: int
) -> DataFrame:
    """Return the shortest substring of ``min_words`` words starting or ending at each byte.

    Each substring is its own segment and anchor. Only word runs that occur more than once are
    extended, byte by byte, into their boundary words.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extract_word_runs(batch, min_words, window_size)
            for batch in split_batches(batches, 2 << 20)
        )

    runs = _filter_shared_anchors(content.mapInArrow(extract_runs, _WORD_RUN_SCHEMA))
    extension = F.col("reach")
    start_delta = F.least(extension, F.lit(0))
    end_delta = F.greatest(extension, F.lit(0))
    hash_inputs = (
        extension,
        F.substring("before", start_delta, -start_delta),
        F.substring("after", 1, end_delta),
    )
    extensions = F.explode(F.sequence(-F.length("before"), F.length("after")))
    return runs.withColumn("reach", extensions).select(
        F.xxhash64("key", *hash_inputs).alias("key"),
        F.xxhash64("digest", *hash_inputs).alias("digest"),
        "doc_id",
        (F.col("start") + start_delta).alias("start"),
        (F.col("end") + end_delta).alias("end"),
        F.lit(0).alias("lead"),
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Drop segments whose anchor occurs only once (the majority), as they contain no repeats."""
    segments = step(segments)
    shared_keys = (
        segments.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return step(segments.join(step(shared_keys).hint("shuffle_hash"), "key"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the first occurrence of each segment.

    ``copied`` flags segments with duplicates, and ``rivals`` counts distinct segments per anchor.
    """
    position = F.struct("doc_id", "start", "end", "lead")
    aggregated = segments.groupBy("key", "digest").agg(
        F.min(position).alias("first"),
        (F.min(position) != F.max(position)).alias("copied"),
    )
    distinct = step(aggregated.select("key", "digest", "first.*", "copied"))
    return distinct.join(
        step(distinct.groupBy("key").agg(F.count("*").alias("rivals"))), "key"
    )


def _find_duplicate_spans(
    segments: DataFrame, distinct: DataFrame, keep_first: bool
) -> DataFrame:
    position = F.struct("doc_id", "start")
    first_occurrences = distinct.filter("copied").select(
        "key", "digest", position.alias("first")
    )
    duplicates = segments.join(first_occurrences, ["key", "digest"])
    if keep_first:
        duplicates = duplicates.filter(position != F.col("first"))
    return duplicates.select("doc_id", "start", "end")


def _with_segment_bytes(segments: DataFrame, content: DataFrame) -> DataFrame:
    fields = ("key", "digest", "start", "end", "lead", "rivals")
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )

    def add_bytes(text: Column) -> Column:
        return F.transform(
            "wanted", lambda s: s.withField("bytes", _slice_bytes(text, s.start, s.end))
        )

    with_text = content.join(hint_shuffle_hash(segments_by_doc), "doc_id")
    return with_text.select("doc_id", F.inline(let(F.col("text"), add_bytes)))


def _find_spans_by_sorting(
    segments: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_repeated_spans(table, window_size, keep_first)
            for table in _rebatch_by_key(batches)
        )

    buckets = segments.repartition("key").sortWithinPartitions("key", "digest")
    return buckets.mapInArrow(search_batches, _SPAN_SCHEMA)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        keys = rows["key"].to_numpy()
        split_idx = (
            np.searchsorted(keys, keys[-1]) if len(rows) >= _SEGMENTS_PER_BATCH else 0
        )
        if split_idx:
            yield rows.slice(0, split_idx)
        buffered = rows.slice(split_idx).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _split_segments(
    segments: DataFrame, window_size: int, num_offsets: int
) -> DataFrame:
    """Split segments into parts of up to ``num_offsets`` windows, counting back from the anchor.

    A part's new anchor is the byte range shared by all windows at those offsets from the old one.
    """
    content = F.col("bytes")
    lead = F.col("lead")
    part = F.col("part")
    last_window = F.length(content) - window_size
    part_bounds = (
        F.floor(distance / num_offsets).cast("int")
        for distance in (lead - last_window, lead)
    )
    anchor_start = lead - part * num_offsets
    start = F.greatest(anchor_start - num_offsets + 1, F.lit(0))
    end = F.least(anchor_start, last_window) + window_size
    anchor = _slice_bytes(
        content, anchor_start, anchor_start + window_size - num_offsets + 1
    )
    return segments.withColumn("part", F.explode(F.sequence(*part_bounds))).select(
        F.xxhash64("key", part, anchor).alias("key"),
        F.xxhash64(_slice_bytes(content, start, end)).alias("digest"),
        "doc_id",
        (F.col("start") + start).alias("start"),
        (F.col("start") + end).alias("end"),
        (anchor_start - start).alias("lead"),
        _slice_bytes(content, start, end).alias("bytes"),
    )
