"""Hot key detection and skew-aware joins.

Rows are counted per hash bucket rather than per key. Each task shuffles at most one count per
bucket regardless of key cardinality, and a bucket's count is an upper bound for every key in it.
"""

import json
import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

HOT_KEY_SETTING = "spark.ticketlake.hotKeyRows"
BROADCAST_KEYS_SETTING = "spark.ticketlake.broadcastKeys"
TASK_ROWS_SETTING = "spark.ticketlake.taskRows"

_DEFAULT_HOT_KEY_ROWS = 50_000
_DEFAULT_MAX_BROADCAST_KEYS = 2_000_000
_DEFAULT_ROWS_PER_TASK = 100_000
_NUM_HASH_BUCKETS = 65_536
_SKEW_FACTOR = 4
_MIN_SALTS = 64


def hash_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket of a row's key."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_HASH_BUCKETS))


def find_heavy_buckets(
    df: DataFrame, keys: Sequence[str], share_denominator: int, row_threshold: int = 0
) -> tuple[list[int], int]:
    """Return the heavy hash buckets and the total row count.

    A bucket is heavy if it has at least ``1 / share_denominator`` of all rows and more than
    ``row_threshold`` rows. At most ``share_denominator`` buckets can qualify, which bounds the
    result collected to the driver.
    """
    bucket_size = F.col("count")
    candidates = F.collect_list(
        F.when(bucket_size > row_threshold, F.struct("slot", "count"))
    )
    bucket_counts = df.groupBy(hash_bucket(keys).alias("slot")).count()
    summary = bucket_counts.agg(
        candidates.alias("large"),
        F.coalesce(F.sum(bucket_size), F.lit(0)).alias("total"),
    )
    heavy_buckets = F.filter(
        "large", lambda bucket: bucket["count"] * share_denominator >= F.col("total")
    )
    return tuple(summary.select(heavy_buckets["slot"], "total").collect()[0])


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching every row with a hot key, or None if there are no hot keys.

    A key is hot if its bucket's row count is several times the average and exceeds
    ``spark.ticketlake.hotKeyRows``.
    """
    row_threshold = _get_int_setting(df, HOT_KEY_SETTING, _DEFAULT_HOT_KEY_ROWS)
    hot_buckets, _ = find_heavy_buckets(
        df, keys, _NUM_HASH_BUCKETS // _SKEW_FACTOR, row_threshold
    )
    if not hot_buckets:
        return None
    log.info(
        "splitting the hot values of %s, found in %d hash slots",
        ", ".join(keys),
        len(hot_buckets),
    )
    return hash_bucket(keys).isin(hot_buckets)


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int, by_range: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    Adaptive query execution (AQE) sizes tasks by compressed bytes and never adds partitions, which
    is too coarse when a task holds several copies of its rows in sorts and hash tables. This
    targets roughly ``spark.ticketlake.taskRows`` rows per task, or fewer.
    """
    repartition = df.repartitionByRange if by_range else df.repartition
    num_partitions = math.ceil(
        row_count / _get_int_setting(df, TASK_ROWS_SETTING, _DEFAULT_ROWS_PER_TASK)
    )
    if num_partitions <= 1:
        return repartition(*keys)
    return repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    row_threshold: int = 500,
) -> DataFrame:
    """Run a many-to-many join, salting keys that have more than ``row_threshold`` left rows.

    AQE splits partitions with large input; this handles joins with large output. Left rows of a
    hot key are salted by a hash of the ``spread_by`` column, and its right rows are replicated
    for every salt. Larger keys get more salts, up to the number of partitions.
    """
    hot_keys = left.groupBy(*keys).count().filter(F.col("count") > row_threshold)
    max_counts = dict(hot_keys.groupBy(hash_bucket(keys)).agg(F.max("count")).collect())
    if not max_counts:
        return left.join(right, list(keys))
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = max(
        _MIN_SALTS, _get_int_setting(left, "spark.sql.shuffle.partitions", _MIN_SALTS)
    )
    salt_counts = np.ones(_NUM_HASH_BUCKETS, np.int32)
    salt_counts[list(max_counts)] = np.clip(
        np.array(list(max_counts.values())) // row_threshold, _MIN_SALTS, num_partitions
    )
    salt_counts_col = F.from_json(F.lit(json.dumps(salt_counts.tolist())), "array<int>")
    num_salts = salt_counts_col[hash_bucket(keys).cast("int")]
    salted_left = left.withColumn("salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_right = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    join_keys = [*keys, "salt"]
    return (
        salted_left.repartition(num_partitions, *join_keys)
        .join(replicated_right.hint("merge"), join_keys)
        .drop("salt")
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``.

    Broadcasts 8-byte key hashes for a semi join if ``keys_df`` has at most
    ``spark.ticketlake.broadcastKeys`` rows. Otherwise ``df`` is returned unfiltered, so the caller
    must still apply an exact join after aggregating.
    """
    if keys_df.count() > _get_int_setting(
        df, BROADCAST_KEYS_SETTING, _DEFAULT_MAX_BROADCAST_KEYS
    ):
        return df
    key_hashes = F.broadcast(keys_df.select(F.xxhash64(key).alias("_wanted")))
    return df.join(key_hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
