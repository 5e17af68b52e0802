"""Near-duplicate detection using banded DartMinHash signatures (LSH) and exact verification.

1. Documents with identical shingles are deduplicated before any comparison.
2. Documents that share a signature band form a bucket, and buckets that share a document form a
   candidate group. Each member gets an edge to one other, which avoids enumerating all pairs.
3. The texts in a group are compared exactly, in blocks. The group's most central document is
   replicated to every block, so even a huge group of near duplicates is resolved in one pass.
4. A group with many members far from its centre, such as a long chain of revisions, is split back
   into its buckets, and step 3 is repeated for each bucket.
5. Members still not connected to a centre are compared with the rest of their group in tiles.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import run_start_mask, label_components, mix64, split_batches
from ticketlake.llm.corpus import hint_shuffle_hash, hash_bucket, step, select_texts
from ticketlake.llm.darts import compute_signatures
from ticketlake.llm.shingles import compute_shingles, find_similar_pairs
from ticketlake.llm.tiles import TILE_KEYS, assign_tiles
from ticketlake.operators.components import connected_components

_SKETCH = "doc_id long, shingles long, fingerprint long, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their lower-cased shingles of ``words``
    words is at least ``threshold``; shingles are weighted by frequency. LSH misses a pair exactly
    at the threshold with a probability of at most ``miss_rate``. Each comparison block is limited
    to about ``block_documents`` documents or ``block_shingles`` shingles; neither limit affects
    the miss rate guarantee.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_size: int = 4
    miss_rate: float = 1e-4
    block_documents: int = 512
    block_shingles: int = 400_000

    def sure_bands(self) -> int:
        """Return the minimum bands shared by a pair at the threshold, subject to the miss rate."""
        band_match_prob = self.threshold**self.band_size
        binomial_probs = (
            math.comb(self.bands, n)
            * band_match_prob**n
            * (1 - band_match_prob) ** (self.bands - n)
            for n in range(self.bands)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_probs))


def find_duplicate_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each input row.

    A class is a connected component of matching documents. Its id is the smallest ``doc_id``, and
    that document is kept. A text shorter than a shingle matches only its copies. A null or blank
    text matches nothing.
    """
    joined = select_texts(documents).join(
        _find_duplicates(documents, similarity), "doc_id", "left"
    )
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return joined.select("doc_id", class_id, F.col("class_id").isNull().alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_duplicate_classes`` marks as kept, with all their columns."""
    duplicates = step(_find_duplicates(documents, similarity).select("doc_id"))
    join_condition = documents["doc_id"] == duplicates["doc_id"]
    return documents.join(hint_shuffle_hash(duplicates), join_condition, "left_anti")


def compute_sketches(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the shingle count, ``fingerprint`` and per-band buckets of each non-blank text."""
    bands = similarity.bands
    band_size = similarity.band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=1 << 19, max_rows=512):
            text_idx, shingles, weights = compute_shingles(
                batch["text"], similarity.words
            )
            if not text_idx.size:
                continue
            is_start = run_start_mask(text_idx)
            starts = np.flatnonzero(is_start)
            ranks = compute_signatures(
                np.cumsum(is_start) - 1, shingles, weights, bands * band_size
            )
            hashed = mix64(
                ranks.view(np.uint64) + np.arange(bands * band_size, dtype=np.uint64)
            )
            buckets = hashed.reshape(-1, band_size).sum(axis=1).view(np.int64)
            weighted_hashes = mix64(mix64(shingles) + weights.view(np.uint64))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx[starts]),
                    "shingles": np.add.reduceat(weights, starts),
                    "fingerprint": np.add.reduceat(weighted_hashes, starts).view(
                        np.int64
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        range(0, len(buckets) + 1, bands), buckets
                    ),
                }
            )

    return select_texts(documents).mapInArrow(sketch_batches, _SKETCH)


def _find_duplicates(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all documents except the first in each class."""
    if not similarity.sure_bands():
        raise ValueError("too few bands for this threshold and miss rate")
    content = select_texts(documents).filter(F.col("doc_id").isNotNull())
    sketches = step(
        compute_sketches(content, similarity).withColumn(
            "signature", F.xxhash64("buckets")
        )
    )
    dedup_keys = ["fingerprint", "signature"]
    originals = sketches.groupBy(*dedup_keys, "shingles", "buckets")
    originals = step(originals.agg(F.min("doc_id").alias("doc_id")))

    edges = _find_verified_edges(
        _find_candidate_buckets(originals, similarity), content, similarity
    )
    classes = connected_components(edges).toDF("original", "class_id")
    original_ids = originals.select(*dedup_keys, F.col("doc_id").alias("original"))
    return (
        sketches.join(original_ids, dedup_keys)
        .join(step(classes, originals.count()), "original", "left")
        .select("doc_id", F.coalesce("class_id", "original").alias("class_id"))
        .filter(F.col("doc_id") != F.col("class_id"))
        .distinct()
    )


def _find_candidate_buckets(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``bucket`` per ``doc_id``, with its ``centrality`` and ``cost``.

    A matching pair shares at least n bands, so each document can drop its n - 1 largest buckets
    and the pair still collides in the smallest one they share. This keeps documents that only
    quote a common passage out of each other's groups.
    """
    min_cost = F.lit(similarity.block_shingles / similarity.block_documents)
    cost = F.least(F.greatest("shingles", min_cost), F.lit(similarity.block_shingles))
    entries = sketches.select(
        "doc_id", "shingles", F.explode("buckets").alias("bucket")
    )
    max_rows = sketches.count() * similarity.bands
    shared_buckets = step(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), max_rows
    )
    doc_window = Window.partitionBy("doc_id")
    ranked = (
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .withColumn("centrality", F.sum("count").over(doc_window))
        .withColumn(
            "place", F.row_number().over(doc_window.orderBy(F.desc("count"), "bucket"))
        )
    )
    candidates = ranked.filter(F.col("place") >= similarity.sure_bands())
    return step(
        candidates.select("bucket", "doc_id", "centrality", cost.alias("cost")),
        max_rows,
    )


def _find_connected_groups(buckets: DataFrame) -> DataFrame:
    """Return one row per document in ``buckets``, with its connected component as ``group``."""
    max_rows = buckets.count()
    min_doc_ids = step(
        buckets.groupBy("bucket").agg(F.min("doc_id").alias("a")), max_rows
    )
    edges = buckets.join(min_doc_ids, "bucket").select("a", F.col("doc_id").alias("b"))
    groups = connected_components(edges).toDF("doc_id", "group")
    return step(buckets.drop("bucket").distinct().join(groups, "doc_id"), max_rows)


def _assign_bucket_groups(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Assign a ``group`` to each bucket with an unresolved member, merging identical buckets."""
    entries = step(buckets.join(members.select("doc_id", "settled"), "doc_id"))
    bucket_groups = entries.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("group"),
        (~F.every("settled") & (F.count("*") > 1)).alias("open"),
    )
    grouped = step(entries.join(step(bucket_groups.filter("open")), "bucket"))
    return step(grouped.select("doc_id", "centrality", "cost", "group").distinct())


def _find_verified_edges(
    buckets: DataFrame, content: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that span the candidates' classes, at most one per row compared."""
    members = _find_connected_groups(buckets)
    block_cost = similarity.block_shingles
    content = step(content.join(hint_shuffle_hash(members), "doc_id", "left_semi"))
    edges, remaining = _find_centre_edges(members, content, similarity)

    # Tiles replicate a text once per block of unresolved members, buckets at most once per band.
    unresolved = (
        remaining.filter(~F.col("settled"))
        .groupBy("group")
        .agg(F.sum("cost").alias("cost"))
    )
    oversized = unresolved.filter(F.col("cost") > similarity.bands * block_cost).select(
        "group"
    )
    if not oversized.isEmpty():
        oversized = step(oversized)
        regrouped = _assign_bucket_groups(
            buckets, step(remaining.join(oversized, "group"))
        )
        bucket_edges, bucket_remaining = _find_centre_edges(
            regrouped, content, similarity
        )
        edges = edges.union(bucket_edges)
        remaining = step(remaining.join(oversized, "group", "left_anti")).unionByName(
            bucket_remaining
        )

    if not remaining.filter(~F.col("settled")).isEmpty():
        tiled = assign_tiles(remaining, "doc_id", block_cost).withColumn(
            "central", F.lit(False)
        )
        edges = edges.union(
            step(_compared(tiled, TILE_KEYS, content, similarity), remaining.count())
        )
    return edges


def _find_centre_edges(
    members: DataFrame, content: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Compare each group in blocks, replicating its centre to every block.

    Return the edges and the members of multi-block groups, ``settled`` if connected to the centre.
    """
    max_rows = members.count()
    groups = members.groupBy("group").agg(
        F.ceil(F.sum("cost") / similarity.block_shingles).cast("int").alias("blocks"),
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("centre"),
    )
    num_blocks = F.col("blocks")
    is_centre = F.col("doc_id") == F.col("centre")
    enriched = members.join(step(groups, max_rows), "group")
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    own_block = F.array(hash_bucket("doc_id", num_blocks))
    block = F.explode(F.when(is_centre, all_blocks).otherwise(own_block))
    block_members = enriched.withColumn("central", is_centre).withColumn("block", block)
    edges = step(
        _compared(block_members, ("group", "block"), content, similarity), max_rows
    )

    statuses = edges.select(
        "group", F.col("b").alias("doc_id"), F.col("central").alias("settled")
    )
    return edges, step(
        enriched.filter(num_blocks > 1).join(statuses.distinct(), ["group", "doc_id"]),
        max_rows,
    )


def _compared(
    members: DataFrame,
    keys: Sequence[str],
    content: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare members grouped by ``keys``, mapping each ``b`` to its component's lowest id ``a``."""
    words = similarity.words
    threshold = similarity.threshold

    def compare_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        ids = rows["doc_id"].to_numpy()
        roots = label_components(
            len(ids), *find_similar_pairs(rows["text"], words, threshold)
        )
        central = np.isin(roots, roots[rows["central"].to_numpy()])
        return pa.table(
            {"group": rows["group"], "a": ids[roots], "b": ids, "central": central}
        )

    grouped = (
        members.select(*keys, "doc_id", "central")
        .join(content, "doc_id")
        .groupBy(*keys)
    )
    return grouped.applyInArrow(
        compare_block, "group long, a long, b long, central boolean"
    )
