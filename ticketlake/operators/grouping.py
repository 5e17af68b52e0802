"""Reusable aggregation and join helpers."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.session import materialise
from ticketlake.sources.literal import create_literal_df


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` per key, breaking ties on the other columns.

    Uses an aggregation rather than a window: partial aggregation emits one row per key from each
    task, so hot keys do not skew the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(*df.columns)


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def with_group_totals(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row; they are null for rows with a null key.

    A window would process each key in a single task. Joining materialised aggregates instead lets
    Spark broadcast them if they are small and split partitions if a key is skewed.
    """
    return df.join(materialise(df.groupBy(key).agg(*agg_exprs)), key, "left")


def with_row_numbers(df: DataFrame, first: int = 0) -> DataFrame:
    """Add a consecutive ``number`` column whose order is arbitrary but stable across reads.

    Each partition is numbered independently; only per-partition statistics reach the driver.
    """
    id_cols = {
        "_task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    with_ids = materialise(df.withColumns(id_cols))
    partition_stats = sorted(
        with_ids.groupBy("_task").agg(F.min("number"), F.count("*")).collect()
    )
    starts = accumulate((size for *_, size in partition_stats), initial=first)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partition_stats, starts)
    ]
    joined = with_ids.join(
        create_literal_df(df.sparkSession, offsets, "_task int, _by long"), "_task"
    )
    return joined.select(*df.columns, (F.col("number") + F.col("_by")).alias("number"))


def explode_cases(cases: Sequence[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes each row into one row per case, with that case's columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in case.items())) for case in cases
    ]
    return F.inline(F.array(*structs))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join on ``keys``."""
    renamed = lookup.withColumnsRenamed({key: f"_{key}" for key in keys})
    condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return df.join(renamed, condition, how).drop(*(f"_{key}" for key in keys))
