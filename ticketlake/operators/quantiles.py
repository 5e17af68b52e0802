"""Exact percentiles computed without shuffling all rows of a group into one partition.

Uses the nearest-rank method: percentile ``p`` of ``n`` values has 1-based rank ``ceil(p * n / 100)``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.numbers import integer_divide
from ticketlake.operators.grouping import join_lookup, explode_cases
from ticketlake.session import materialise


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and the named percentiles for each key of a histogram.

    The histogram has one row per key and ``value_col``, with the frequency in ``count``.
    """
    quantile_aggs = [
        F.min(
            F.when(
                F.col("reached") >= _percentile_position(F.lit(percent)),
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        _with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(*extra_aggs, *quantile_aggs)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
) -> DataFrame:
    """Compute ``group_size`` and the named percentiles of a high-cardinality integer column per key.

    The first pass counts rows in coarse bins to locate the bin containing each percentile. The
    second pass counts individual values in those bins only. Both passes shuffle only counts.
    """
    binned = df.withColumn("bin", integer_divide(F.col(value_col), F.lit(bin_width)))
    exploded_percents = explode_cases(
        [{"percent": F.lit(percent)} for percent in percentiles.values()]
    )
    target_bins = (
        _with_cumulative_counts(binned.groupBy(*keys, "bin").count(), keys, "bin")
        .select("*", exploded_percents)
        .withColumn(
            "place",
            _percentile_position(F.col("percent")) - F.col("reached") + F.col("count"),
        )
        .filter(F.col("place").between(1, F.col("count")))
        .select(*keys, "bin", "percent", "place", "group_size")
    )
    group_cols = [*keys, "percent", "place", "group_size"]
    value_counts = (
        join_lookup(binned, materialise(target_bins), [*keys, "bin"])
        .groupBy(*group_cols, value_col)
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    quantile_aggs = [
        F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        value_counts.withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("place"))
        .groupBy(*keys, "group_size")
        .agg(*quantile_aggs)
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "group_size": F.sum("count").over(full_window),
        }
    )


def _percentile_position(percent: Column) -> Column:
    return integer_divide(percent * F.col("group_size") + 99, F.lit(100))
