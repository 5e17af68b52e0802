"""SLA metrics measured in the business hours of each market's service desk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import MICROS_PER_HOUR, to_centihours, micros_between
from ticketlake.functions.numbers import count_where, integer_divide
from ticketlake.operators.sla import with_target

_MICROS_PER_MINUTE = MICROS_PER_HOUR // 60


def summarise_breaches(
    tickets: DataFrame, targets: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Summarise resolution times and breaches in elapsed and business hours by market and severity.

    Includes tickets that have a target and were resolved at or after creation. Business hours use
    the market's local time. Business-hour metrics are null for markets without a calendar.
    """
    elapsed = F.col("elapsed")
    business_time = F.col("worked")
    is_breach = lifecycle.exceeds_target(to_centihours(business_time))
    workday_holidays = F.filter(F.array_distinct("holidays"), _is_workday)
    # Clamp to zero: when DST ends, a later instant can have an earlier local time.
    duration = F.greatest(
        _cumulative_business_micros("resolved_at")
        - _cumulative_business_micros("created_at"),
        F.lit(0),
    )
    return (
        with_target(
            tickets.filter(F.col("resolved_at") >= F.col("created_at")),
            targets,
            "inner",
        )
        .join(calendars.withColumn("holidays", workday_holidays), "market", "left")
        .withColumn("elapsed", micros_between("created_at", "resolved_at"))
        .withColumn("worked", F.when(F.col("time_zone").isNotNull(), duration))
        .groupBy("market", "severity")
        .agg(
            F.count("*").alias("resolved"),
            F.avg(elapsed / MICROS_PER_HOUR).alias("avg_hours"),
            F.avg(business_time / MICROS_PER_HOUR).alias("avg_business_hours"),
            count_where(lifecycle.exceeds_target(to_centihours(elapsed))).alias(
                "breached"
            ),
            F.when(F.count(business_time) > 0, count_where(is_breach)).alias(
                "breached_business"
            ),
        )
    )


def _is_workday(day: Column) -> Column:
    return F.array_contains("working_days", F.weekday(day) + 1)


def _cumulative_business_micros(timestamp_col: str) -> Column:
    """Return the business time in microseconds from a fixed epoch to ``timestamp_col``.

    A duration is the difference of two such values, which avoids iterating over a ticket's days.
    """
    local_ts = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), timestamp_col)
    day = local_ts.cast("date")
    epoch_monday = F.lit("0001-01-01").cast("date")

    def count_business_days_before(day: Column) -> Column:
        return (
            integer_divide(F.datediff(day, epoch_monday), F.lit(7))
            * F.size("working_days")
            + F.size(
                F.filter("working_days", lambda weekday: weekday <= F.weekday(day))
            )
            - F.size(F.filter("holidays", lambda holiday: holiday < day))
        )

    opens, closes = (
        F.col(minute_col).cast("long") * _MICROS_PER_MINUTE
        for minute_col in ("opens_minute", "closes_minute")
    )
    time_of_day = micros_between(day.cast("timestamp_ntz"), local_ts)
    is_open = _is_workday(day) & ~F.array_contains("holidays", day)
    intraday = F.when(
        is_open, F.least(F.greatest(time_of_day, opens), closes) - opens
    ).otherwise(0)
    # Wrap the day in an array so it is evaluated once rather than once per holiday.
    return (
        F.transform(F.array(day), count_business_days_before)[0] * (closes - opens)
        + intraday
    )
