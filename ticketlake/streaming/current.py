"""Streaming jobs that maintain ticket version history and current-state tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.operators.incremental import PerTicketTable, apply_count_deltas
from ticketlake.operators.kpi import ACTION_LIST_FIELDS
from ticketlake.operators.versions import VERSION_ORDER, get_current_versions
from ticketlake.schema import (
    DELIVERY_SCHEMA,
    LONG,
    TICKET_SCHEMA,
    columns,
    build_ticket_schema,
)
from ticketlake.sources.store import Change, Store, Table
from ticketlake.streaming.runner import deduplicate_stream, run_stream, settled

_BACKLOG_GROUP_KEYS = ["market", "severity", "status"]

TICKET_VERSIONS = Table("ticket_versions", TICKET_SCHEMA)
CURRENT_TICKETS = PerTicketTable(
    "current_tickets", columns(DELIVERY_SCHEMA["delivery_id"], *TICKET_SCHEMA)
)
OPEN_COUNTS = Table(
    "open_backlog", build_ticket_schema(*_BACKLOG_GROUP_KEYS, open_tickets=LONG)
)
_OPEN_TICKETS = PerTicketTable(
    "open_tickets", build_ticket_schema("ticket_id", *_BACKLOG_GROUP_KEYS)
)
_ACTION_LIST = PerTicketTable(
    "p1_action_list", build_ticket_schema(*ACTION_LIST_FIELDS, "resolved_at")
)


def keep_versions(
    feed: DataFrame, store: Store, every: timedelta | None = None
) -> None:
    """Append each distinct ticket version exactly once, regardless of duplicate or late deliveries."""
    versions = deduplicate_stream(feed.select(*TICKET_SCHEMA.names))
    run_stream(
        versions,
        store,
        "versions",
        lambda batch, change: change.append(TICKET_VERSIONS, batch),
        every,
    )


def keep_current(feed: DataFrame, store: Store, every: timedelta | None = None) -> None:
    """Upsert each ticket's latest version. A late-arriving version never overwrites a newer one."""

    def upsert(batch: DataFrame, change: Change) -> None:
        with settled(batch, store) as updates:
            CURRENT_TICKETS.put(change, updates)

    run_stream(
        get_current_versions(feed.select(*CURRENT_TICKETS.schema.names)),
        store,
        "current",
        upsert,
        every,
    )


def keep_open_backlog(
    feed: DataFrame, store: Store, every: timedelta | None = None
) -> None:
    """Count open tickets per market, severity and status, subtracting those that leave a group."""

    def update_counts(batch: DataFrame, change: Change) -> None:
        with settled(batch, store) as updates:
            increments = updates.filter(lifecycle.is_open()).select(
                *_BACKLOG_GROUP_KEYS, F.lit(1)
            )
            decrements = _OPEN_TICKETS.read(store, among=updates).select(
                *_BACKLOG_GROUP_KEYS, F.lit(-1)
            )
            deltas = increments.union(decrements).toDF(*OPEN_COUNTS.schema.names)
            apply_count_deltas(change, OPEN_COUNTS, deltas, ["open_tickets"])
            _OPEN_TICKETS.sync(change, updates, lifecycle.is_open())

    current_versions = get_current_versions(
        feed.select("ticket_id", *VERSION_ORDER, *_BACKLOG_GROUP_KEYS)
    )
    run_stream(current_versions, store, "open_backlog", update_counts, every)


def keep_action_list(
    feed: DataFrame, store: Store, every: timedelta | None = None
) -> None:
    """Track open critical tickets, adding escalated or reopened ones and removing finished ones."""

    def sync_action_list(batch: DataFrame, change: Change) -> None:
        with settled(batch, store) as updates:
            _ACTION_LIST.sync(change, updates, lifecycle.is_open_critical())

    versions = feed.select(
        *_ACTION_LIST.schema.names, *VERSION_ORDER, "severity", "status"
    )
    run_stream(
        get_current_versions(versions), store, "action_list", sync_action_list, every
    )


def action_list(store: Store, now: datetime | None = None) -> DataFrame:
    """Read the stored action list and add each ticket's age in days as of ``now``."""
    tickets = _ACTION_LIST.read(store)
    return tickets.select(
        *ACTION_LIST_FIELDS, lifecycle.days_open(now).alias("days_open")
    )
