"""Service KPIs. Each takes curated tickets and counts every row, including duplicates.

Each KPI scans the columns it needs once and uses partial aggregation to keep the shuffle small.
For time-dependent KPIs, ``now`` defaults to the current time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import (
    timestamp_literal,
    to_naive_utc,
    utc_date,
    week_start,
)
from ticketlake.functions.numbers import (
    count_where,
    percentage,
    ratio_to_tenths,
    sum_where,
)
from ticketlake.operators.grouping import global_aggregate
from ticketlake.operators.quantiles import histogram_quantiles
from ticketlake.schema import SEVERITIES

# Age buckets for open tickets, each mapped to its inclusive upper bound in whole days.
_AGE_BUCKETS = {"0-1 day": 1, "2-3 days": 3, "4-7 days": 7}
_OLDEST_BUCKET = "7+ days"
_RECENT_DAYS = 30
_WEIGHT_COLUMN = "_stands_for"

ACTION_LIST_FIELDS = (
    "ticket_id",
    "created_at",
    "category",
    "market",
    "dealer_id",
    "model_series",
)


def enrich(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add each ticket's age and resolution time, in whole hours and days."""
    now = to_naive_utc(now)
    return tickets.withColumns(
        {
            "hours_since_created": lifecycle.hours_since_created(now),
            "resolution_hours": lifecycle.resolution_hours(),
            "days_open": lifecycle.days_open(now),
        }
    )


def preaggregate_tickets(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Pre-aggregate tickets into weighted rows at the grain the count KPIs need as of ``now``.

    The KPIs by date, week, market and severity give the same result on this small table as on the
    tickets, so they can share one scan.
    """
    is_recent = F.col("created_at") >= timestamp_literal(
        to_naive_utc(now) - timedelta(days=_RECENT_DAYS)
    )
    group_cols = ("market", "severity", "status", "sla_breached")
    return (
        tickets.groupBy(
            *group_cols, utc_date("created_at").alias("day"), is_recent.alias("recent")
        )
        .agg(
            F.min("created_at").alias("created_at"), F.count("*").alias(_WEIGHT_COLUMN)
        )
        .drop("day", "recent")
    )


def volume_by_date(tickets: DataFrame) -> DataFrame:
    """Count tickets per creation date, omitting dates with no tickets."""
    return (
        tickets.groupBy(utc_date("created_at").alias("ticket_date"))
        .agg(_ticket_count(tickets).alias("ticket_count"))
        .orderBy(F.asc_nulls_last("ticket_date"))
    )


def daily_volume(
    tickets: DataFrame, now: datetime | None = None, days: int = _RECENT_DAYS
) -> DataFrame:
    """Count tickets per creation date, starting ``days`` days before ``now``."""
    since = timestamp_literal(to_naive_utc(now) - timedelta(days=days))
    return volume_by_date(tickets.filter(F.col("created_at") >= since))


def severity_share(tickets: DataFrame) -> DataFrame:
    """Compute the number and percentage of tickets per severity."""
    counts = tickets.groupBy("severity").agg(_ticket_count(tickets).alias("cnt"))
    return (
        counts.withColumn("all_tickets", global_aggregate(counts, F.sum("cnt")))
        .select(
            "severity",
            "cnt",
            percentage(F.col("cnt"), F.col("all_tickets")).alias("pct"),
        )
        .orderBy(F.asc_nulls_last("severity"))
    )


def breach_by_severity(tickets: DataFrame) -> DataFrame:
    """Compute the SLA breach rate from the stored flag per severity, followed by an overall row."""
    counts = tickets.groupBy("severity").agg(
        _ticket_count(tickets).alias("total"), _breach_count(tickets).alias("breached")
    )
    grand_total = counts.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("total", "breached")
        )
    )
    return (
        counts.select(F.lit(False).alias("is_overall"), "*")
        .union(grand_total.select(F.lit(True), F.lit("ALL"), "*"))
        .withColumn("breach_pct", percentage(F.col("breached"), F.col("total")))
        .orderBy("is_overall", F.asc_nulls_last("severity"))
    )


def resolution_by_severity(tickets: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile resolution time per severity.

    Times are in whole hours, which have low cardinality, so a histogram is both exact and smaller
    than a sketch.
    """
    histogram = (
        tickets.filter(lifecycle.has_resolution_time())
        .groupBy("severity", lifecycle.resolution_hours().alias("hours"))
        .count()
    )
    mean = ratio_to_tenths(F.sum(F.col("hours") * F.col("count")), F.sum("count"))
    return histogram_quantiles(
        histogram,
        ["severity"],
        "hours",
        {"median_res_hrs": 50, "p95_res_hrs": 95},
        mean.alias("avg_res_hrs"),
    ).orderBy(F.asc_nulls_last("severity"))


def market_volume(tickets: DataFrame) -> DataFrame:
    """Count tickets and SLA breaches per market, highest volume first."""
    return (
        tickets.groupBy("market")
        .agg(
            _ticket_count(tickets).alias("tickets"),
            _breach_count(tickets).alias("sla_breaches"),
        )
        .orderBy(F.desc("tickets"), "market")
    )


def top_categories(tickets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent issue categories, breaking ties by name."""
    return (
        tickets.groupBy("category")
        .agg(F.count("*").alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("category"))
        .limit(top_n)
    )


def open_age_buckets(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Count open tickets per age bucket, newest first. Unknown ages go in the oldest bucket."""
    age = F.col("days_open")
    bucket = F.coalesce(
        *(F.when(age <= max_days, label) for label, max_days in _AGE_BUCKETS.items()),
        F.lit(_OLDEST_BUCKET),
    )
    return (
        tickets.filter(lifecycle.is_open())
        .select(lifecycle.days_open(now).alias("days_open"))
        .groupBy(bucket.alias("age_bucket"))
        .agg(F.count("*").alias("open_tickets"), F.min(age).alias("youngest"))
        .orderBy(F.asc_nulls_last("youngest"))
        .drop("youngest")
    )


def market_severity(tickets: DataFrame) -> DataFrame:
    """Count tickets per market and severity, with one row per heat map cell."""
    return (
        tickets.groupBy("market", "severity")
        .agg(_ticket_count(tickets).alias("cnt"))
        .orderBy("market", F.asc_nulls_last("severity"))
    )


def market_severity_grid(tickets: DataFrame) -> DataFrame:
    """Pivot the heat map to one column per severity, plus one for unknown or null severities."""
    severity = F.col("severity")
    known_counts = [
        count_where(severity == label).alias(label.lower()) for label in SEVERITIES
    ]
    other_count = count_where(severity.isNull() | ~severity.isin(*SEVERITIES))
    return (
        tickets.groupBy("market")
        .agg(*known_counts, other_count.alias("other_severity"))
        .orderBy("market")
    )


def weekly_status(tickets: DataFrame) -> DataFrame:
    """Count tickets per creation week (starting on Monday) and current status."""
    return (
        tickets.groupBy(week_start("created_at").alias("week_start"), "status")
        .agg(_ticket_count(tickets).alias("cnt"))
        .withColumn("week_start", F.col("week_start").cast("timestamp_ntz"))
        .orderBy(F.asc_nulls_last("week_start"), F.asc_nulls_last("status"))
    )


def open_critical_list(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the action list of open critical tickets, oldest first."""
    # The extra sort keys avoid skew by spreading equal timestamps, and even duplicates, across tasks.
    return (
        tickets.filter(lifecycle.is_open_critical())
        .select(*ACTION_LIST_FIELDS, lifecycle.days_open(now).alias("days_open"))
        .orderBy(F.asc_nulls_last("created_at"), "ticket_id", F.spark_partition_id())
    )


def headline_metrics(tickets: DataFrame) -> DataFrame:
    """Return one row with the ticket count, breach rate and mean resolution time."""
    total = F.count("*")
    breached = count_where("sla_breached")
    return tickets.withColumn("hours", lifecycle.resolution_hours()).agg(
        total.alias("tickets"),
        breached.alias("breached"),
        percentage(breached, total).alias("breach_pct"),
        F.count("hours").alias("resolved"),
        F.avg("hours").alias("avg_resolution_hours"),
    )


def _ticket_count(df: DataFrame) -> Column:
    return F.sum(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in df.columns else F.count("*")


def _breach_count(df: DataFrame) -> Column:
    is_breached = F.col("sla_breached")
    return (
        sum_where(is_breached, _WEIGHT_COLUMN)
        if _WEIGHT_COLUMN in df.columns
        else count_where(is_breached)
    )
