"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
A word's base probability is (c + 0.1) / (N + 0.1 (V + 1)), from exact counts. Each higher order is
interpolated with the one below:

    P(w | h) = L c(h w) / c(h) + (1 - L) P(w | shorter h),    L = weight c(h) / (c(h) + 8)

An order's weight is a leave-one-out estimate from the corpus: the fraction of its occurrences after
a stored context whose n-gram would still be in the filter if that occurrence were held out.

Tasks pre-aggregate counts and send each shard one packed row per order, so frequent words cause
no skew. The number of shards grows with the corpus, and the filters are only queried within their
shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    to_binary_array,
    run_start_mask,
    lengths_to_offsets,
    split_batches,
)
from ticketlake.llm.bloom import QuantisationScale, build_filter
from ticketlake.llm.corpus import hash_bucket, step, select_texts
from ticketlake.llm.ngrams import (
    ModelStatistics,
    split_by_shard,
    lookup_bloom_counts,
    hash_ngrams,
    key_dtype,
    unpack_numbers,
    compute_scores,
    lookup_word_counts,
)
from ticketlake.sources.files import Folder

BROADCAST_BYTES = 160 << 20
SHARD_TEXT_BYTES = 4 << 20

_WAVES = 3
_SHARDS_FOLDER = "shards"
_SUMMARY_FILE = "summary.json"
_COUNTS = "shard long, n long, keys binary, counts binary"
_PROBES = "shard long, n long, keys binary, block int"
_ANSWERS = "shard long, n long, block int, counts binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a stored table with a row per shard and order, and its size in bytes."""

    shards: DataFrame
    statistics: ModelStatistics
    size: int

    def save(self, path: str) -> None:
        """Write the model to a folder with no existing model; ``load`` rejects partial writes."""
        folder = Folder(self.shards.sparkSession, path)
        self.shards.write.parquet(folder.path(_SHARDS_FOLDER))
        folder.write_json(
            _SUMMARY_FILE, self.statistics._asdict() | {"size": self.size}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        folder = Folder(spark, path)
        summary = folder.read_json(_SUMMARY_FILE)
        size = summary.pop("size")
        scale = QuantisationScale(*summary.pop("scale"))
        shards = spark.read.parquet(folder.path(_SHARDS_FOLDER))
        return cls(shards, ModelStatistics(scale=scale, **summary), size)


def train(
    documents: DataFrame,
    order: int = 3,
    min_count: int = 1,
    base: float = 2.0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Train a model by counting n-grams up to ``order`` in every row, including duplicate rows.

    All unigrams are kept, and so are all longer n-grams unless ``min_count`` is raised. Counts of
    longer n-grams are rounded down on a logarithmic scale with the given ``base``. A null text
    contributes only an end-of-text token. A model trained on no rows gives every token probability
    one.
    """
    if order < 1 or min_count < 1 or base <= 1:
        raise ValueError("order and min_count must be at least 1, and base more than 1")
    content = select_texts(documents).select("text")
    scale = QuantisationScale(min_count, base)
    num_shards = _estimate_num_partitions(content, shard_text_bytes)

    def count_ngrams(
        n: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SHARD_TEXT_BYTES):
            *_, (_, _, ngrams) = hash_ngrams(batch["text"], n)
            unique_ngrams, counts = np.unique(ngrams, return_counts=True)
            rows, offsets = _group_keys_by_shard(unique_ngrams, n, num_shards)
            yield rows.append_column(
                "counts", to_binary_array(counts.astype(np.uint32), offsets)
            )

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, n = (value.as_py() for value in key)
        keys, inverse = np.unique(
            unpack_numbers(rows["keys"], key_dtype(n)), return_inverse=True
        )
        counts = np.bincount(inverse, unpack_numbers(rows["counts"], np.uint32)).astype(
            np.int64
        )
        count_threshold = 1 if n == 1 else min_count
        row = {
            "shard": shard,
            "n": n,
            "keys": keys.tobytes() if n == 1 else b"",
            "counts": (
                counts if n == 1 else build_filter(keys, counts, scale)
            ).tobytes(),
            "types": len(keys),
            "total": counts.sum(),
            "foreseen": counts[counts > count_threshold].sum(),
        }
        return pa.Table.from_pylist([row])

    def build_shards_for_order(n: int) -> DataFrame:
        partial_counts = content.mapInArrow(partial(count_ngrams, n), _COUNTS).groupBy(
            "shard", "n"
        )
        schema = f"{_COUNTS}, types long, total long, foreseen long"
        return step(partial_counts.applyInArrow(build_shard, schema))

    # One order's shuffle files are freed before those of the next are written.
    shards = reduce(DataFrame.union, map(build_shards_for_order, range(1, order + 1)))
    shards_with_size = shards.withColumn("size", F.length("keys") + F.length("counts"))
    order_stats = np.zeros((order + 1, 4), np.int64)
    for n, *values in (
        shards_with_size.groupBy("n")
        .sum("types", "total", "foreseen", "size")
        .collect()
    ):
        order_stats[n] = values
    types, totals, held_out_hits, sizes = order_stats.T.tolist()
    weights = [
        min(held_out_hits[n] / (held_out_hits[n - 1] + 1), 1)
        for n in range(2, order + 1)
    ]
    return LanguageModel(
        shards,
        ModelStatistics(num_shards, scale, totals[1], types[1], weights),
        sum(sizes),
    )


def score(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The scores are log10 probabilities of the whole text under the unigram model and the full model.
    A null text is scored as a single end-of-text token. Each block of texts is scored by looking up
    its distinct n-grams in the shards. Word counts that fit in ``broadcast_bytes`` are broadcast
    instead, which gives the same scores.

    To limit executor disk usage, blocks are processed in a few waves, each of which frees its
    shuffle files before the next begins.
    """
    content, sc = select_texts(documents), documents.sparkSession.sparkContext
    num_blocks = _estimate_num_partitions(content, SHARD_TEXT_BYTES)
    num_waves = min(_WAVES, math.ceil(num_blocks / sc.defaultParallelism))
    num_replicas = math.ceil(num_blocks / num_waves / model.statistics.shards)
    content = content.withColumn(
        "block", hash_bucket(F.struct("doc_id", "text"), num_blocks)
    )
    vocabulary = _broadcast_vocabulary(model.shards, broadcast_bytes)

    def score_wave(wave: int) -> DataFrame:
        wave_df = content.filter(F.col("block") % num_waves == wave)
        return step(
            _score_blocks(
                wave_df, model.shards, model.statistics, vocabulary, num_replicas
            )
        )

    return reduce(DataFrame.union, map(score_wave, range(num_waves)))


def _broadcast_vocabulary(shards: DataFrame, at_most: int) -> Broadcast | None:
    """Broadcast sorted word hashes and counts, or return None if they exceed ``at_most`` bytes."""
    unigrams = shards.filter(F.col("n") == 1).select("shard", "keys", "counts")
    if (
        unigrams.agg(F.sum(F.length("keys") + F.length("counts"))).first()[0] or 0
    ) > at_most:
        return None
    rows = sorted(unigrams.collect())
    keys = np.frombuffer(b"".join(row["keys"] for row in rows), np.uint64)
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.int64)
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return shards.sparkSession.sparkContext.broadcast((keys, counts))


def _score_blocks(
    content: DataFrame,
    shards: DataFrame,
    model: ModelStatistics,
    vocabulary: Broadcast | None,
    num_replicas: int,
) -> DataFrame:
    """Score blocks of texts, reusing one shuffle of the texts for both lookup and scoring.

    Bloom filter lookups return quantisation levels. Blocks are hashed across ``num_replicas``
    replicas of each shard, so that a large corpus does not overload a small model's few shards.
    """
    floors = model.scale.floors()
    level_dtype = np.min_scalar_type(len(floors))
    min_probe_order = 1 if vocabulary is None else 2

    def build_probes(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        batches = []
        for n, (_, _, ngrams) in enumerate(
            hash_ngrams(rows["text"], len(model.weights) + 1), 1
        ):
            ngrams = np.sort(ngrams) if n >= min_probe_order else ngrams[:0]
            batches.append(
                _group_keys_by_shard(ngrams[run_start_mask(ngrams)], n, model.shards)[0]
            )
        probes = pa.Table.from_batches(batches)
        return probes.append_column("block", pa.repeat(key[0], len(probes)))

    def probe_shard(
        key: tuple[pa.Scalar, ...], probes: pa.Table, shard: pa.Table
    ) -> pa.Table:
        n = key[1].as_py()
        keys = unpack_numbers(probes["keys"], key_dtype(n))
        if n == 1:
            shard_vocabulary = unpack_numbers(shard["keys"], np.uint64), unpack_numbers(
                shard["counts"], np.int64
            )
            counts = lookup_word_counts(*shard_vocabulary, keys)
        else:
            bloom_filter = (
                unpack_numbers(shard["counts"], np.uint64)
                if len(shard)
                else np.zeros(1, np.uint64)
            )
            filter_offsets = np.array([0, len(bloom_filter)])
            counts = lookup_bloom_counts(
                bloom_filter, filter_offsets, keys.astype(np.uint64), model.scale
            )
            counts = np.searchsorted(floors, counts).astype(level_dtype)
        offsets = lengths_to_offsets(
            pc.binary_length(probes["keys"]).to_numpy() // keys.itemsize
        )
        probe_ids = probes.select(["shard", "n", "block"])
        return probe_ids.append_column("counts", to_binary_array(counts, offsets))

    def score_block(rows: pa.Table, probe_results: pa.Table) -> pa.Table:
        def get_counts(n: int, ngrams: np.ndarray) -> np.ndarray:
            if n < min_probe_order:
                return lookup_word_counts(*vocabulary.value, ngrams)
            packed = probe_results.filter(pc.field("n") == n).sort_by("shard")["counts"]
            return (
                unpack_numbers(packed, np.int64)
                if n == 1
                else floors[unpack_numbers(packed, level_dtype)]
            )

        return pa.table(
            {"doc_id": rows["doc_id"]} | compute_scores(rows["text"], model, get_counts)
        )

    blocks = content.repartition("block")
    join_keys = ("shard", "n", "copy")
    probes_df = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .applyInArrow(build_probes, _PROBES)
    )
    probes_df = probes_df.withColumn("copy", hash_bucket("block", num_replicas))
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    replicas = shards.filter(F.col("n") >= min_probe_order).withColumn(
        "copy", replica_id
    )
    counts_df = (
        probes_df.groupBy(*join_keys)
        .cogroup(replicas.groupBy(*join_keys))
        .applyInArrow(probe_shard, _ANSWERS)
    )
    return (
        blocks.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(score_block, _SCORES)
    )


def _estimate_num_partitions(content: DataFrame, bytes_per_partition: int) -> int:
    total_bytes = content.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    return math.ceil(total_bytes / bytes_per_partition)


def _group_keys_by_shard(
    sorted_keys: np.ndarray, n: int, num_shards: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    shard_ids, offsets = split_by_shard(sorted_keys, num_shards)
    keys = to_binary_array(sorted_keys.astype(key_dtype(n)), offsets)
    return (
        pa.record_batch(
            {"shard": shard_ids, "n": np.full(len(shard_ids), n), "keys": keys}
        ),
        offsets,
    )
