"""Queries that run a streaming job over all available change feed data and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators.kpi import ACTION_LIST_FIELDS
from ticketlake.queries.common import REPORTING_TIME, create_store
from ticketlake.queries.sql_parts import (
    CURRENT_VERSIONS,
    DAYS_OPEN,
    IS_FINISHED,
    IS_OPEN,
    NOW,
    RESOLUTION_CENTIHOURS,
    TICKET_COLUMNS,
    sql_elapsed_hours,
)
from ticketlake.sources.dataset import Dataset
from ticketlake.streaming import activity, alerts, contacts, current
from ticketlake.streaming.runner import read_feed


def stream_deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed and return one row per ticket version."""
    store = create_store(spark, "versions")
    current.keep_versions(_read_update_stream(spark, data_dir), store)
    return store.read(current.TICKET_VERSIONS)


STREAM_DEDUPLICATE_FEED_SQL = f"SELECT DISTINCT {TICKET_COLUMNS} FROM ticket_updates"


def stream_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed and return the latest version of each ticket."""
    store = create_store(spark, "current")
    current.keep_current(_read_update_stream(spark, data_dir), store)
    return current.CURRENT_TICKETS.read(store)


STREAM_UPSERT_CURRENT_SQL = (
    f"SELECT delivery_id, {TICKET_COLUMNS} FROM {CURRENT_VERSIONS}"
)


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current open ticket counts by market, severity and status."""
    store = create_store(spark, "open-backlog")
    current.keep_open_backlog(_read_update_stream(spark, data_dir), store)
    return store.read(current.OPEN_COUNTS)


STREAM_OPEN_BACKLOG_SQL = f"""
SELECT market, severity, status, count(*) AS open_tickets
FROM {CURRENT_VERSIONS} WHERE {IS_OPEN} GROUP BY ALL
"""


def stream_p1_action_list(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the current list of open P1 tickets."""
    store = create_store(spark, "action-list")
    current.keep_action_list(_read_update_stream(spark, data_dir), store)
    return current.action_list(store, now)


STREAM_P1_ACTION_LIST_SQL = f"""
SELECT {", ".join(ACTION_LIST_FIELDS)}, {DAYS_OPEN} AS days_open
FROM {CURRENT_VERSIONS} WHERE {IS_OPEN} AND severity = 'P1'
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of ticket updates, opened tickets and finished tickets."""
    store = create_store(spark, "hourly-activity")
    activity.keep_hourly_activity(_read_update_stream(spark, data_dir), store)
    return activity.hourly_activity(store)


STREAM_HOURLY_ACTIVITY_SQL = """
SELECT date_trunc('hour', updated_at) AS hour_start, market,
       count(DISTINCT (ticket_id, updated_at)) AS changes,
       count(DISTINCT ticket_id) FILTER (updated_at = created_at) AS opened,
       count(DISTINCT ticket_id) FILTER (updated_at = resolved_at) AS finished
FROM ticket_updates WHERE received_at <= updated_at + INTERVAL 24 HOUR GROUP BY 1, 2
"""


def stream_sliding_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA breach rate of resolutions in each 24-hour sliding window."""
    store = create_store(spark, "sliding-breaches")
    sla_targets = Dataset(spark, data_dir).sla_targets
    activity.keep_sliding_breaches(
        _read_update_stream(spark, data_dir), sla_targets, store
    )
    return activity.sliding_breach_rates(store)


STREAM_SLIDING_BREACH_RATE_SQL = f"""
SELECT period_start, severity, count(*) AS resolved,
       count(*) FILTER ({RESOLUTION_CENTIHOURS} > target_hours * 100) AS breached,
       breached / resolved AS breach_rate
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, resolved_at) - to_hours(unnest([0, 6, 12, 18]))
                  AS period_start
    FROM (SELECT DISTINCT ticket_id, created_at, resolved_at, severity FROM ticket_updates)
    JOIN sla_targets USING (severity) WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL
) GROUP BY 1, 2
"""


def stream_sla_alerts(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the current alerts for SLA deadlines missed before ``now``."""
    store = create_store(spark, "alerts")
    sla_targets = Dataset(spark, data_dir).sla_targets
    alerts.keep_alerts(_read_update_stream(spark, data_dir), sla_targets, store, now)
    return alerts.ALERTS.read(store)


STREAM_SLA_ALERTS_SQL = f"""
SELECT ticket_id, severity, dealer_id, created_at + to_hours(target_hours) AS due_at, finished_at
FROM (
    SELECT *, min(updated_at) FILTER ({IS_FINISHED}) OVER (PARTITION BY ticket_id) AS finished_at
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at, delivery_id) = 1
) JOIN sla_targets USING (severity)
WHERE due_at < {NOW} AND (finished_at IS NULL OR finished_at > due_at)
"""


def stream_repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tickets created for the same vehicle within a week of each other."""
    store = create_store(spark, "repeat-contacts")
    contacts.keep_repeat_contacts(_read_update_stream(spark, data_dir), store)
    return store.read(contacts.REPEAT_CONTACTS)


STREAM_REPEAT_CONTACTS_SQL = f"""
WITH contacts AS (SELECT DISTINCT ticket_id, vin_last6, created_at FROM ticket_updates)
SELECT vin_last6, a.ticket_id AS earlier_ticket_id, a.created_at AS earlier_created_at,
       b.ticket_id AS later_ticket_id, b.created_at AS later_created_at,
       {sql_elapsed_hours("a.created_at", "b.created_at")} AS gap_hours
FROM contacts a JOIN contacts b USING (vin_last6)
WHERE a.ticket_id <> b.ticket_id
  AND b.created_at > a.created_at AND b.created_at <= a.created_at + INTERVAL 7 DAY
"""


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, Dataset(spark, data_dir).path("ticket_updates"))
