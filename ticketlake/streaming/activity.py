"""Streaming counts by event-time window. Events are deduplicated before they are counted.

The tables are partitioned by week, so a batch rewrites only the affected weeks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import hour_start, add_hours, week_start
from ticketlake.operators.grouping import explode_cases
from ticketlake.operators.incremental import apply_count_deltas
from ticketlake.operators.sla import with_target
from ticketlake.schema import DATE, DELIVERY_SCHEMA, LONG, TEXT, TIMESTAMP, columns
from ticketlake.sources.store import Change, Store, Table
from ticketlake.streaming.runner import deduplicate_stream, run_stream, running

_PERIOD_HOURS, _STEP_HOURS = 24, 6

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    columns(
        hour_start=TIMESTAMP,
        market=TEXT,
        changes=LONG,
        opened=LONG,
        finished=LONG,
        week=DATE,
    ),
    partition="week",
)
LATE_EVENTS = Table("too_late", DELIVERY_SCHEMA)
PERIOD_COUNTS = Table(
    "sliding_breaches",
    columns(
        period_start=TIMESTAMP, severity=TEXT, resolved=LONG, breached=LONG, week=DATE
    ),
    partition="week",
)


def keep_hourly_activity(
    feed: DataFrame,
    store: Store,
    every: timedelta | None = None,
    max_delay: timedelta = timedelta(hours=24),
) -> None:
    """Count ticket changes, opened tickets and finished tickets per hour and market.

    Deliveries received more than ``max_delay`` after their event time go to ``LATE_EVENTS``
    instead. Lateness is evaluated per record, so the counts do not depend on batch boundaries
    as they would with a watermark.
    """
    updated_at = F.col("updated_at")
    is_late = F.col("received_at") - updated_at > F.lit(max_delay)
    # Deduplicate changes per ticket and timestamp, and open/finish events per ticket and hour.
    event_types = {
        "changes": (F.lit(True), updated_at),
        "opened": (updated_at == F.col("created_at"), F.col("hour_start")),
        "finished": (updated_at == F.col("resolved_at"), F.col("hour_start")),
    }
    cases = [
        {"kind": F.lit(event_type), "moment": F.when(condition, event_time)}
        for event_type, (condition, event_time) in event_types.items()
    ]
    events = (
        feed.filter(~is_late)
        .withColumn("hour_start", hour_start("updated_at"))
        .select("market", "ticket_id", explode_cases(cases))
        .filter(F.col("moment").isNotNull())
    )

    def update_counts(batch: DataFrame, change: Change) -> None:
        count_cols = {
            event_type: (F.col("kind") == event_type).cast("long")
            for event_type in event_types
        }
        time_cols = {"hour_start": hour_start("moment"), "week": week_start("moment")}
        deltas = batch.withColumns(time_cols | count_cols)
        apply_count_deltas(change, HOURLY_ACTIVITY, deltas, list(event_types))

    late_writer = feed.filter(is_late).writeStream.format("parquet")
    with running(
        late_writer.option("path", store.path(LATE_EVENTS)), store, "too_late", every
    ):
        run_stream(
            deduplicate_stream(events), store, "hourly_activity", update_counts, every
        )


def hourly_activity(store: Store) -> DataFrame:
    """Read the stored counts per hour and market."""
    return store.read(HOURLY_ACTIVITY).drop("week")


def keep_sliding_breaches(
    feed: DataFrame, targets: DataFrame, store: Store, every: timedelta | None = None
) -> None:
    """Count resolutions and SLA breaches per severity in 24-hour windows that slide by six hours."""
    required_cols = ["ticket_id", "created_at", "resolved_at", "severity"]

    def update_counts(batch: DataFrame, change: Change) -> None:
        last_window_start = add_hours(
            hour_start("resolved_at"), -(F.hour("resolved_at") % _STEP_HOURS)
        )
        offset_hours = F.explode(F.lit(list(range(0, _PERIOD_HOURS, _STEP_HOURS))))
        is_breached = lifecycle.exceeds_target(lifecycle.resolution_centihours())
        deltas = (
            with_target(batch, targets, "inner")
            .groupBy(last_window_start.alias("last_start"), "severity")
            .agg(
                F.count("*").alias("resolved"),
                F.sum(is_breached.cast("int")).alias("breached"),
            )
            .withColumn("hours_back", offset_hours)
            .withColumn("period_start", add_hours("last_start", -F.col("hours_back")))
            .withColumn("week", week_start("period_start"))
        )
        apply_count_deltas(change, PERIOD_COUNTS, deltas, ["resolved", "breached"])

    resolutions = deduplicate_stream(
        feed.filter(lifecycle.all_not_null(*required_cols)).select(*required_cols)
    )
    run_stream(resolutions, store, "sliding_breaches", update_counts, every)


def sliding_breach_rates(store: Store) -> DataFrame:
    """Read the stored counts per window and severity, and add the breach rate."""
    breach_rate = F.col("breached") / F.col("resolved")
    return store.read(PERIOD_COUNTS).drop("week").withColumn("breach_rate", breach_rate)
