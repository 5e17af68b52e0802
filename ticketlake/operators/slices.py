"""Multidimensional aggregation of ticket metrics over grouping sets."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.numbers import count_where
from ticketlake.operators.grouping import join_lookup, explode_cases
from ticketlake.operators.skew import repartition_by_row_count

DASHBOARD_FILTERS = ("market", "severity", "category", "channel")
HOTSPOT_ATTRIBUTES = ("dealer_id", "category", "channel", "model_series")


def dashboard_cube(tickets: DataFrame) -> DataFrame:
    """Compute the dashboard measures for every grouping set of the filter dimensions.

    Additive measures are pre-aggregated before being expanded to the grouping sets. Distinct
    customer counts are non-additive and are computed separately.
    """
    pre_aggregated = (
        tickets.withColumn("hours", lifecycle.resolution_hours())
        .groupBy(*DASHBOARD_FILTERS)
        .agg(
            F.count("*").alias("tickets"),
            count_where("sla_breached").alias("breached"),
            F.sum("hours").alias("hours"),
            F.count("hours").alias("timed"),
        )
    )
    grouping_label = F.concat_ws(
        ",", *(F.when(_in_grouping_set(dim), dim) for dim in DASHBOARD_FILTERS)
    )
    return (
        _expand_grouping_sets(
            pre_aggregated, F.lit(0), F.lit(2 ** len(DASHBOARD_FILTERS) - 1)
        )
        .unionByName(
            _count_customers_per_grouping_set(tickets), allowMissingColumns=True
        )
        .withColumn(
            "grouped_by", F.when(grouping_label == "", "all").otherwise(grouping_label)
        )
        .groupBy("grouped_by", *DASHBOARD_FILTERS)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("breached").alias("breached"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
            F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_res_hrs"),
        )
    )


def find_breach_hotspots(
    tickets: DataFrame,
    attributes: Sequence[str] = HOTSPOT_ATTRIBUTES,
    max_depth: int = 3,
    top_n: int = 50,
) -> DataFrame:
    """Return the slices with the most breaches above the number expected from their severity mix.

    A slice is a combination of values for up to ``max_depth`` of the ``attributes``. Slices are
    built from pre-aggregated counts rather than individual tickets.
    """
    pre_aggregated = (
        tickets.filter(F.col("sla_breached").isNotNull())
        .groupBy("severity", *attributes)
        .agg(
            F.count("*").alias("tickets"), count_where("sla_breached").alias("breached")
        )
    )
    baseline_rates = pre_aggregated.groupBy("severity").agg(
        (F.sum("breached") / F.sum("tickets")).alias("rate")
    )
    grouping_sets = [
        {
            "is_complete": lifecycle.all_not_null(*subset),
            **_grouping_set_columns(subset, attributes),
        }
        for size in range(1, max_depth + 1)
        for subset in combinations(attributes, size)
    ]
    return (
        join_lookup(pre_aggregated, baseline_rates, ["severity"])
        .select("tickets", "breached", "rate", explode_cases(grouping_sets))
        .filter("is_complete")
        .groupBy(*attributes)
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("breached").alias("breached"),
            F.sum(F.col("tickets") * F.col("rate")).alias("expected"),
        )
        .withColumn("excess", F.col("breached") - F.col("expected"))
        .orderBy(F.round("excess", 6).desc(), *map(F.asc_nulls_last, attributes))
        .limit(top_n)
    )


def _count_customers_per_grouping_set(tickets: DataFrame) -> DataFrame:
    """Compute the exact distinct customer count for each group of every grouping set.

    Rows are first deduplicated by customer and dimensions, so even a fleet customer has no more
    rows than the result. Grouping sets with the same last dimension form a family. Each row is
    shuffled once per family, keyed by customer and that dimension's value, and is only expanded
    to the family's grouping sets within the task.
    """
    dedup_cols = ["customer_id", *DASHBOARD_FILTERS]
    row_count = tickets.count()
    deduplicated = (
        tickets.filter(F.col("customer_id").isNotNull()).select(*dedup_cols).distinct()
    )
    families = [
        {
            "first": F.lit(2**n // 2),
            "value": last_dim,
            **_grouping_set_columns(DASHBOARD_FILTERS[:n], DASHBOARD_FILTERS),
        }
        for n, last_dim in enumerate([F.lit(""), *map(F.col, DASHBOARD_FILTERS)])
    ]
    exploded = repartition_by_row_count(deduplicated, dedup_cols, row_count).select(
        "customer_id", explode_cases(families)
    )
    repartitioned = repartition_by_row_count(
        exploded, ["customer_id", "first", "value"], row_count * len(families)
    )
    first_mask = F.col("first")
    group_customers = _expand_grouping_sets(
        repartitioned, first_mask, F.greatest(first_mask, 2 * first_mask - 1)
    ).distinct()
    return group_customers.groupBy("subset", *DASHBOARD_FILTERS).agg(
        F.count("*").alias("customers")
    )


def _expand_grouping_sets(
    df: DataFrame, first_mask: Column, last_mask: Column
) -> DataFrame:
    """Replicate rows for each ``subset`` bitmask in the range, setting excluded dimensions to null."""
    exploded = df.withColumn("subset", F.explode(F.sequence(first_mask, last_mask)))
    return exploded.withColumns(
        {dim: F.when(_in_grouping_set(dim), F.col(dim)) for dim in DASHBOARD_FILTERS}
    )


def _in_grouping_set(dimension: str) -> Column:
    """Check whether the bit for ``dimension`` is set in the ``subset`` bitmask."""
    return F.col("subset").bitwiseAND(1 << DASHBOARD_FILTERS.index(dimension)) > 0


def _grouping_set_columns(
    grouping_set: Sequence[str], dimensions: Sequence[str]
) -> dict[str, Column]:
    return {
        dim: F.col(dim) if dim in grouping_set else F.lit(None).cast("string")
        for dim in dimensions
    }
