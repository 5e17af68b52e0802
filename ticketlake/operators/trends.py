"""Time series analysis: volume trends, spike detection, forecasts and breach rate decomposition.

Each operator first aggregates tickets by day or period, so its windows have at most one row per day.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import day_number, timestamp_literal, utc_date
from ticketlake.functions.numbers import count_where
from ticketlake.operators.grouping import global_aggregate
from ticketlake.session import materialise

_DAYS_PER_WEEK = 7


def daily_volume_trend(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each market's daily volume, 7-day moving average and week-over-week change."""
    volumes = _fill_missing_days(
        _daily_volumes(tickets), start_date - timedelta(days=_DAYS_PER_WEEK), end_date
    )
    daily_window = Window.partitionBy("market").orderBy("ticket_date")
    prior_week_volume = F.lag("tickets", _DAYS_PER_WEEK).over(daily_window)
    return volumes.select(
        "market",
        "ticket_date",
        "tickets",
        F.avg("tickets")
        .over(daily_window.rowsBetween(1 - _DAYS_PER_WEEK, 0))
        .alias("avg_7d"),
        F.try_divide(F.col("tickets") - prior_week_volume, prior_week_volume).alias(
            "week_change"
        ),
    ).filter(F.col("ticket_date") >= start_date)


def detect_defect_spikes(
    tickets: DataFrame,
    start_date: date,
    end_date: date,
    baseline_weeks: int = 4,
    min_score: float = 3.0,
    min_ratio: float = 1.5,
) -> DataFrame:
    """Find days when volume for a model series and category far exceeds its weekday baseline.

    The score is the excess over the baseline in standard deviations, assuming Poisson counts.
    """
    lookback_days = baseline_weeks * _DAYS_PER_WEEK
    day_offset = day_number(F.col("ticket_date"), start_date)
    baseline_window = (
        Window.partitionBy("model_series", "category", F.weekday("ticket_date"))
        .orderBy(day_offset)
        .rangeBetween(-lookback_days, -1)
    )
    volume = F.col("tickets")
    baseline = F.col("baseline")
    baseline_total = F.coalesce(F.sum(volume).over(baseline_window), F.lit(0))
    return (
        tickets.filter(lifecycle.all_not_null("model_series", "category"))
        .filter(_created_between(start_date - timedelta(days=lookback_days), end_date))
        .groupBy(
            "model_series", "category", utc_date("created_at").alias("ticket_date")
        )
        .agg(F.count_distinct("ticket_id").alias("tickets"))
        .withColumn("baseline", baseline_total / baseline_weeks)
        .withColumn("score", (volume - baseline) / F.sqrt(baseline + 1))
        .filter(
            (day_offset >= 0)
            & (F.col("score") >= min_score)
            & (volume >= baseline * min_ratio)
        )
    )


def forecast_volume(
    tickets: DataFrame,
    markets: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    level_weeks: int = 2,
    seasonality_weeks: int = 8,
    baseline_weeks: int = 4,
) -> DataFrame:
    """Forecast the daily volume of ``markets`` from ``start_date``, using only earlier data.

    The forecast distributes a market's recent weekly volume according to its longer-term
    day-of-week seasonality. The actual volume and a flat mean baseline are included for comparison.
    """
    history_days = max(level_weeks, seasonality_weeks, baseline_weeks) * _DAYS_PER_WEEK
    history_start = start_date - timedelta(days=history_days)
    end_date = start_date + timedelta(days=horizon_days - 1)
    volumes = markets.join(
        _daily_volumes(tickets.filter(_created_between(history_start, end_date))),
        "market",
        "left",
    )
    day_offset = day_number(F.col("ticket_date"), start_date)

    def sum_recent_volume(weeks: int, *partition_cols: Column) -> Column:
        volume = F.when(
            day_offset.between(-weeks * _DAYS_PER_WEEK, -1), F.col("tickets")
        )
        return F.sum(volume).over(Window.partitionBy("market", *partition_cols))

    weekday_share = F.try_divide(
        sum_recent_volume(seasonality_weeks, F.weekday("ticket_date")),
        sum_recent_volume(seasonality_weeks),
    )
    forecast = (
        sum_recent_volume(level_weeks)
        / level_weeks
        * F.coalesce(weekday_share, F.lit(0.0))
    )
    return (
        _fill_missing_days(volumes, history_start, end_date)
        .select(
            "market",
            "ticket_date",
            F.col("tickets").alias("actual"),
            (
                sum_recent_volume(baseline_weeks) / (baseline_weeks * _DAYS_PER_WEEK)
            ).alias("baseline"),
            forecast.alias("forecast"),
        )
        .filter(day_offset >= 0)
    )


def decompose_breach_rate_change(
    tickets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Decompose the change in breach rate from the preceding period of equal length.

    For each market and severity, ``rate_effect`` reflects the change in its breach rate and
    ``mix_effect`` the change in its share of tickets. The effects sum exactly to the change in
    the overall rate (Kitagawa, 1955). They are null if either period has no tickets.
    """
    period_length = end_date - start_date + timedelta(days=1)
    is_recent = utc_date("created_at") >= start_date
    is_breached = F.col("sla_breached")
    count_conditions = {
        "tickets_before": ~is_recent,
        "tickets_recent": is_recent,
        "breached_before": is_breached & ~is_recent,
        "breached_recent": is_breached & is_recent,
    }
    group_counts = materialise(
        tickets.filter(_created_between(start_date - period_length, end_date))
        .groupBy("market", "severity")
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    totals = global_aggregate(
        group_counts, F.struct(*(F.sum(name).alias(name) for name in count_conditions))
    )

    periods = ("before", "recent")
    share = {p: F.try_divide(f"tickets_{p}", f"totals.tickets_{p}") for p in periods}
    rate = {p: F.try_divide(f"breached_{p}", f"tickets_{p}") for p in periods}
    mean_overall_rate = (
        sum(
            F.try_divide(f"totals.breached_{p}", f"totals.tickets_{p}") for p in periods
        )
        / 2
    )
    # A group present in only one period has a mix effect but no rate effect.
    rate_before = F.coalesce(rate["before"], rate["recent"])
    rate_recent = F.coalesce(rate["recent"], rate["before"])
    return group_counts.withColumn("totals", totals).select(
        "market",
        "severity",
        *(f"tickets_{p}" for p in periods),
        *(rate[p].alias(f"rate_{p}") for p in periods),
        ((rate_recent - rate_before) * (share["before"] + share["recent"]) / 2).alias(
            "rate_effect"
        ),
        (
            (share["recent"] - share["before"])
            * ((rate_before + rate_recent) / 2 - mean_overall_rate)
        ).alias("mix_effect"),
    )


def _created_between(start_date: date, end_date: date) -> Column:
    """Build an inclusive date filter on raw ``created_at`` to allow Parquet predicate pushdown."""
    start = datetime.combine(start_date, time())
    end = datetime.combine(end_date + timedelta(days=1), time())
    return (F.col("created_at") >= timestamp_literal(start)) & (
        F.col("created_at") < timestamp_literal(end)
    )


def _daily_volumes(tickets: DataFrame) -> DataFrame:
    return tickets.groupBy(
        "market", utc_date("created_at").alias("ticket_date")
    ).count()


def _fill_missing_days(
    volumes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per market in ``volumes`` and date in the range, zero-filling missing days."""
    in_range = F.col("ticket_date").between(start_date, end_date)
    counts_by_date = F.map_from_entries(
        F.collect_list(F.when(in_range, F.struct("ticket_date", "count")))
    )
    return (
        volumes.groupBy("market")
        .agg(counts_by_date.alias("by_date"))
        .withColumn(
            "ticket_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .select(
            "market",
            "ticket_date",
            F.coalesce(F.try_element_at("by_date", "ticket_date"), F.lit(0)).alias(
                "tickets"
            ),
        )
    )
