"""Ticket resolution time distributions: percentiles, histograms and survival curves."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import (
    MICROS_PER_HOUR,
    timestamp_literal,
    micros_between,
    to_naive_utc,
    utc_date,
)
from ticketlake.operators.quantiles import exact_quantiles, histogram_quantiles

_PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p95_hours": 95, "p99_hours": 99}
_BIN_MICROS = MICROS_PER_HOUR // 12


def exact_percentiles(tickets: DataFrame) -> DataFrame:
    """Compute exact resolution time percentiles, in fractional hours, per market and severity."""
    durations = tickets.filter(lifecycle.has_resolution_time()).select(
        "market",
        "severity",
        micros_between("created_at", "resolved_at").alias("micros"),
    )
    keys = ["market", "severity"]
    return exact_quantiles(durations, keys, "micros", _PERCENTILES, _BIN_MICROS).select(
        *keys,
        F.col("group_size").alias("resolved"),
        *((F.col(name) / MICROS_PER_HOUR).alias(name) for name in _PERCENTILES),
    )


def survival_curves(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Estimate the share of tickets unresolved after each whole hour, per severity (Kaplan-Meier).

    Open tickets are right-censored at their current age to avoid bias towards fast resolutions.
    """
    now = to_naive_utc(now)
    ascending_window = Window.partitionBy("severity").orderBy("duration_hours")
    descending_window = Window.partitionBy("severity").orderBy(F.desc("duration_hours"))
    return (
        tickets.filter(
            F.coalesce("resolved_at", timestamp_literal(now)) >= F.col("created_at")
        )
        .groupBy("severity", lifecycle.hours_since_created(now).alias("duration_hours"))
        .agg(F.count("*").alias("ended"), F.count("resolved_at").alias("resolved"))
        .select(
            "severity",
            "duration_hours",
            F.sum("ended").over(descending_window).alias("at_risk"),
            "resolved",
        )
        .filter(F.col("resolved") > 0)
        .withColumn(
            "unresolved_share",
            F.product(1 - F.col("resolved") / F.col("at_risk")).over(ascending_window),
        )
    )


def build_daily_histograms(tickets: DataFrame) -> DataFrame:
    """Build a histogram of whole resolution hours for each resolution date and severity.

    Histograms can be merged losslessly, and their size depends only on the range of hours.
    """
    hours = lifecycle.resolution_hours().alias("hours")
    return (
        tickets.filter(lifecycle.has_resolution_time())
        .groupBy(utc_date("resolved_at").alias("resolved_date"), "severity", hours)
        .count()
        .groupBy("resolved_date", "severity")
        .agg(
            F.sort_array(F.collect_list(F.struct("hours", "count"))).alias("histogram")
        )
    )


def trailing_percentiles(
    daily_histograms: DataFrame, start_date: date, end_date: date, window_days: int = 28
) -> DataFrame:
    """Compute the rolling median and p95 over ``window_days`` days, per report date and severity."""
    resolved_date = F.col("resolved_date")
    report_dates = F.sequence(
        F.greatest(resolved_date, F.lit(start_date)),
        F.least(F.date_add(resolved_date, window_days - 1), F.lit(end_date)),
    )
    keys = ["report_date", "severity"]
    merged_histograms = (
        daily_histograms.filter(
            resolved_date.between(
                start_date - timedelta(days=window_days - 1), end_date
            )
        )
        .select(F.explode(report_dates).alias("report_date"), "severity", "histogram")
        .repartition(*keys)
        .select(*keys, F.inline("histogram"))
        .groupBy(*keys, "hours")
        .agg(F.sum("count").alias("count"))
    )
    return histogram_quantiles(
        merged_histograms,
        keys,
        "hours",
        {"median_res_hrs": 50, "p95_res_hrs": 95},
        F.sum("count").alias("resolved"),
    )
