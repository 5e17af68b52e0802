"""SLA compliance metrics for tickets."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import day_number, hours_between, timestamp_literal
from ticketlake.functions.numbers import count_where
from ticketlake.operators.grouping import explode_cases
from ticketlake.schema import SLA_TARGET_SCHEMA
from ticketlake.sources.literal import create_literal_df

# Default resolution target in hours for each severity.
STANDARD_TARGET_HOURS = {"P1": 4, "P2": 8, "P3": 48, "P4": 120}


def standard_targets(spark: SparkSession) -> DataFrame:
    """Return the default SLA targets as a DataFrame, for networks that do not define their own."""
    return create_literal_df(spark, STANDARD_TARGET_HOURS.items(), SLA_TARGET_SCHEMA)


def with_target(tickets: DataFrame, targets: DataFrame, how: str = "left") -> DataFrame:
    """Add ``target_hours`` by joining on severity. Spark broadcasts the targets if small enough."""
    return tickets.join(targets, "severity", how)


def compute_breach_flags(
    tickets: DataFrame, targets: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Recompute each ticket's SLA target, elapsed hours and breach flag."""
    return with_target(tickets, targets).select(
        "ticket_id",
        "created_at",
        "severity",
        "status",
        "target_hours",
        (lifecycle.resolution_centihours() / 100).alias("elapsed_hours"),
        lifecycle.breaches_sla(now).alias("breached"),
    )


def audit_breach_flags(
    tickets: DataFrame, targets: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Reconcile stored and recomputed breach flags, counting outcomes per market and severity."""
    stored = F.col("sla_breached")
    computed = F.col("by_rule")
    outcomes = {
        "unjudged": computed.isNull(),
        "flag_missing": computed.isNotNull() & stored.isNull(),
        "agreed": stored == computed,
        "missed": computed & ~stored,
        "overstated": stored & ~computed,
    }
    return (
        with_target(tickets, targets)
        .withColumn("by_rule", lifecycle.breaches_sla(now))
        .groupBy("market", "severity")
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in outcomes.items()
            )
        )
    )


def at_risk_queue(
    tickets: DataFrame, targets: DataFrame, now: datetime | None = None, top_n: int = 10
) -> DataFrame:
    """Return each dealer's ``top_n`` unresolved tickets with the earliest upcoming deadlines.

    Each task keeps only its local ``top_n`` rows per dealer before the ranking shuffle.
    """
    now_ts = timestamp_literal(now)
    active_tickets = tickets.filter(
        lifecycle.is_working()
        & F.col("resolved_at").isNull()
        & lifecycle.all_not_null("ticket_id", "dealer_id", "created_at")
    )
    position = F.row_number().over(
        Window.partitionBy("dealer_id").orderBy("due_at", "ticket_id")
    )
    return (
        with_target(active_tickets, targets, "inner")
        .filter(lifecycle.due_at() >= now_ts)
        .groupBy("dealer_id", "ticket_id")
        .agg(F.min(lifecycle.due_at()).alias("due_at"))
        .select("dealer_id", position.alias("queue_position"), "ticket_id", "due_at")
        .filter(F.col("queue_position") <= top_n)
        .withColumn("hours_left", hours_between(now_ts, "due_at"))
    )


def simulate_targets(
    tickets: DataFrame,
    targets: DataFrame,
    percents: Sequence[int] = (50, 75, 100, 125, 150, 200),
) -> DataFrame:
    """Compute the breach rate of resolved tickets with SLA targets scaled to each percentage."""
    target_hours = F.col("target_hours").cast("long")
    breach_counts = (
        with_target(tickets.filter(lifecycle.has_resolution_time()), targets, "inner")
        .withColumn("elapsed", lifecycle.resolution_centihours())
        .groupBy("market", "severity", "target_hours")
        .agg(
            F.count("*").alias("resolved"),
            *(
                count_where(F.col("elapsed") > target_hours * p).alias(f"over_{p}")
                for p in percents
            ),
        )
    )
    scenarios = [
        {
            "target_pct": F.lit(p),
            "trial_hours": target_hours * p / 100,
            "resolved": F.col("resolved"),
            "breached": F.col(f"over_{p}"),
            "breach_rate": F.col(f"over_{p}") / F.col("resolved"),
        }
        for p in percents
    ]
    return breach_counts.select("market", "severity", explode_cases(scenarios))


def daily_backlog(
    tickets: DataFrame, targets: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count unresolved and overdue tickets at the end of each day, per market and severity.

    To avoid exploding tickets into one row per open day, each ticket emits +1 when it enters the
    backlog or becomes overdue and -1 when it leaves. The counts are running sums of these deltas.
    """
    num_days = (end_date - start_date).days + 1

    def to_day_offset(timestamp: Column) -> Column:
        return F.greatest(day_number(timestamp.cast("date"), start_date), F.lit(0))

    entry_day = to_day_offset(F.col("created_at"))
    exit_day = F.when(F.col("resolved_at").isNull(), num_days).otherwise(
        F.least(to_day_offset(F.col("resolved_at")), F.lit(num_days))
    )
    due_day = F.when(F.col("target_hours").isNull(), exit_day).otherwise(
        F.least(F.greatest(to_day_offset(lifecycle.due_at()), entry_day), exit_day)
    )
    deltas = [
        {"day": F.col("enters"), "backlog": F.lit(1), "overdue": F.lit(0)},
        {"day": F.col("falls_due"), "backlog": F.lit(0), "overdue": F.lit(1)},
        {"day": F.col("leaves"), "backlog": F.lit(-1), "overdue": F.lit(-1)},
    ]
    daily_window = Window.partitionBy("market", "severity").orderBy("day")
    return (
        with_target(tickets.filter(F.col("created_at").isNotNull()), targets)
        .withColumns({"enters": entry_day, "falls_due": due_day, "leaves": exit_day})
        .filter(F.col("enters") < F.col("leaves"))
        .select("market", "severity", explode_cases(deltas))
        .groupBy("market", "severity", "day")
        .agg(F.sum("backlog").alias("backlog"), F.sum("overdue").alias("overdue"))
        .withColumns(
            {
                "backlog": F.sum("backlog").over(daily_window),
                "overdue": F.sum("overdue").over(daily_window),
                "until": F.lead("day").over(daily_window) - 1,
            }
        )
        .filter(F.col("backlog") > 0)
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select(
            F.date_add(F.lit(start_date), "day").alias("backlog_date"),
            "market",
            "severity",
            "backlog",
            "overdue",
        )
    )
