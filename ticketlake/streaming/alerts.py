"""Alerts for tickets that are not finished by their SLA deadline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import timestamp_literal
from ticketlake.operators.incremental import PerTicketTable
from ticketlake.operators.sla import with_target
from ticketlake.operators.versions import VERSION_ORDER
from ticketlake.schema import TIMESTAMP, build_ticket_schema
from ticketlake.sources.store import Change, Store
from ticketlake.streaming.runner import run_stream, settled

_DEADLINE_SCHEMA = build_ticket_schema(
    "ticket_id", "severity", "dealer_id", due_at=TIMESTAMP, finished_at=TIMESTAMP
)
ALERTS = PerTicketTable("sla_alerts", _DEADLINE_SCHEMA)
_UPCOMING_DEADLINES = PerTicketTable("upcoming_deadlines", _DEADLINE_SCHEMA)


def keep_alerts(
    feed: DataFrame,
    targets: DataFrame,
    store: Store,
    now: datetime | None = None,
    every: timedelta | None = None,
) -> None:
    """Raise an alert for each missed deadline, and retract it if late data shows the SLA was met.

    A ticket's earliest version sets its deadline. Upcoming deadlines are stored in a separate
    table that every batch checks, so an alert fires even if the ticket gets no further updates.
    Deadlines are compared with ``now``, which defaults to the current time at each batch.
    """

    def check_deadlines(batch: DataFrame, change: Change) -> None:
        is_past_due = F.col("due_at") < timestamp_literal(now)
        is_unmet = F.col("finished_at").isNull() | (
            F.col("finished_at") > F.col("due_at")
        )
        batch_deadlines = with_target(batch, targets).withColumn(
            "due_at", lifecycle.due_at()
        )
        with settled(batch_deadlines.select(*_DEADLINE_SCHEMA.names), store) as updates:
            newly_overdue = _UPCOMING_DEADLINES.read(store).filter(is_past_due)
            deadlines = updates.unionByName(
                newly_overdue.join(updates, "ticket_id", "left_anti")
            )
            ALERTS.sync(change, deadlines, is_unmet & is_past_due)
            _UPCOMING_DEADLINES.sync(change, deadlines, is_unmet & ~is_past_due)

    first_version = F.min(
        F.struct(*VERSION_ORDER, "severity", "dealer_id", "created_at")
    )
    finished_at = F.min(F.when(lifecycle.is_finished(), F.col("updated_at")))
    tickets = (
        _with_heartbeat(feed)
        .groupBy("ticket_id")
        .agg(first_version.alias("first"), finished_at.alias("finished_at"))
        .select("ticket_id", "first.*", "finished_at")
    )
    run_stream(tickets, store, "sla_alerts", check_deadlines, every)


def _with_heartbeat(feed: DataFrame) -> DataFrame:
    """Force a micro-batch at every trigger, even when the feed is idle, without adding rows."""
    rate_reader = feed.sparkSession.readStream.format("rate-micro-batch")
    heartbeats = rate_reader.load(rowsPerBatch=1, numPartitions=1)
    empty_stream = heartbeats.filter(F.col("value") < 0).select()
    return feed.unionByName(empty_stream, allowMissingColumns=True)
