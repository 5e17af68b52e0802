"""Batch reports on the change feed."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import history, snapshots
from ticketlake.plans import daily_mart, publish
from ticketlake.queries.common import REPORTING_TIME, create_store
from ticketlake.queries.sql_parts import (
    BREACHED_COUNT,
    CURRENT_VERSIONS,
    IS_FINISHED,
    IS_OPEN,
    IS_WORKING,
    NOW,
    sql_elapsed_hours,
    sql_micros,
    sql_rounded_divide,
)
from ticketlake.schema import SEVERITIES
from ticketlake.sources.dataset import Dataset

_SNAPSHOT_WEEKS = 13

_VERSIONS = """(
    SELECT * FROM ticket_updates
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY ticket_id, updated_at)
)"""
_IN_ORDER = "OVER (PARTITION BY ticket_id ORDER BY updated_at)"


def _sql_state_at(timestamps_sql: str) -> str:
    return f"""(
        SELECT * FROM ticket_updates JOIN {timestamps_sql} AS moments(moment) ON updated_at <= moment
        QUALIFY row_number() OVER (
            PARTITION BY ticket_id, moment ORDER BY updated_at DESC, delivery_id DESC) = 1
    )"""


def _sql_transitions(field: str) -> str:
    return f"""
    WITH stays AS (
        SELECT * FROM {_VERSIONS} WHERE {field} IS NOT NULL
        QUALIFY {field} IS DISTINCT FROM lag({field}) {_IN_ORDER}
    ), moves AS (
        SELECT {field} AS from_{field}, lead({field}) {_IN_ORDER} AS to_{field},
               {sql_elapsed_hours("updated_at", f"lead(updated_at) {_IN_ORDER}")} AS hours
        FROM stays
    )
    SELECT from_{field}, to_{field}, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_{field}) AS share,
           avg(hours) AS avg_hours
    FROM moves WHERE to_{field} IS NOT NULL GROUP BY 1, 2
    """


def incremental_daily_mart(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Build the daily KPI table as of a week before ``now``, then refresh it incrementally."""
    feed = Dataset(spark, data_dir).ticket_updates
    store = create_store(spark, "daily-mart")
    daily_mart.refresh(feed, store, received_before=now - timedelta(weeks=1))
    daily_mart.refresh(feed, store)
    return store.read(daily_mart.DAILY_KPIS)


INCREMENTAL_DAILY_MART_SQL = f"""
SELECT created_at::DATE AS ticket_date, market, count(*) AS tickets,
       count(*) FILTER ({IS_OPEN}) AS open_tickets, {BREACHED_COUNT} AS breached
FROM {CURRENT_VERSIONS} GROUP BY 1, 2
"""


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each ticket's status, severity and dealer."""
    feed = Dataset(spark, data_dir).ticket_updates
    return publish.publish_status_history(feed, create_store(spark, "history"))


TICKET_STATUS_HISTORY_SQL = f"""
SELECT ticket_id, row_number() {_IN_ORDER}::INT AS period_no, status, severity, dealer_id,
       updated_at AS valid_from, lead(updated_at) {_IN_ORDER} AS valid_to,
       lead(updated_at) {_IN_ORDER} IS NULL AS is_current
FROM (
    SELECT * FROM {_VERSIONS}
    QUALIFY [status, severity, dealer_id] IS DISTINCT FROM
            lag([status, severity, dealer_id]) {_IN_ORDER}
)
"""


def weekly_status_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count tickets by market and status as of each of the last 13 Mondays."""
    first_monday = now.date() - timedelta(days=now.weekday(), weeks=_SNAPSHOT_WEEKS - 1)
    feed = Dataset(spark, data_dir).ticket_updates
    return snapshots.status_snapshots(
        feed, datetime.combine(first_monday, time()), _SNAPSHOT_WEEKS
    )


WEEKLY_STATUS_SNAPSHOTS_SQL = f"""
SELECT moment AS snapshot_at, market, status, count(*) AS tickets
FROM {_sql_state_at(f"range(TIMESTAMP '2026-01-05', {NOW}, INTERVAL 7 DAY)")} GROUP BY ALL
"""


def time_in_status(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the time tickets spend in each active status, by severity."""
    return history.time_in_status(Dataset(spark, data_dir).ticket_updates, now)


TIME_IN_STATUS_SQL = f"""
SELECT severity, status, count(DISTINCT ticket_id) AS tickets,
       sum(greatest({sql_elapsed_hours("updated_at", "until")}, 0)) AS total_hours,
       total_hours / count(DISTINCT ticket_id) AS avg_hours
FROM (SELECT *, least(lead(updated_at) {_IN_ORDER}, {NOW}) AS until FROM {_VERSIONS})
WHERE {IS_WORKING} GROUP BY severity, status
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status transition's frequency and the average time in the previous status."""
    return history.count_transitions(Dataset(spark, data_dir).ticket_updates, "status")


STATUS_TRANSITIONS_SQL = _sql_transitions("status")


def dealer_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handoff counts and the average time to handoff for each pair of dealers."""
    return history.count_transitions(
        Dataset(spark, data_dir).ticket_updates, "dealer_id"
    )


DEALER_HANDOFFS_SQL = _sql_transitions("dealer_id")


def severity_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count escalated and downgraded tickets by initial category and severity."""
    return history.count_escalations(Dataset(spark, data_dir).ticket_updates)


SEVERITY_ESCALATIONS_SQL = f"""
WITH rated AS (SELECT * FROM ticket_updates WHERE severity IN {SEVERITIES}),
firsts AS (
    SELECT *, (
        SELECT min(r.updated_at) FROM rated r
        WHERE r.ticket_id = f.ticket_id AND r.severity < f.severity
    ) AS escalated_at,
    EXISTS (FROM rated r WHERE r.ticket_id = f.ticket_id AND r.severity > f.severity) AS went_down
    FROM rated f
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at, delivery_id) = 1
)
SELECT category, severity, count(*) AS tickets, count(escalated_at) AS escalated,
       count(*) FILTER (went_down) AS downgraded, escalated / count(*) AS escalation_rate,
       avg({sql_elapsed_hours("updated_at", "escalated_at")}) AS avg_hours_to_escalation
FROM firsts GROUP BY category, severity
"""


def reopen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reopen rate of each dealer's finished tickets."""
    return history.reopen_rates(Dataset(spark, data_dir).ticket_updates)


REOPEN_RATES_SQL = f"""
WITH versions AS {_VERSIONS}, finishes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM versions later
        WHERE later.ticket_id = v.ticket_id AND later.updated_at > v.updated_at
          AND later.{IS_WORKING}
    ) AS came_back
    FROM versions v WHERE {IS_FINISHED} QUALIFY row_number() {_IN_ORDER} = 1
)
SELECT dealer_id, count(*) AS finished, count(*) FILTER (came_back) AS reopened,
       reopened / finished AS reopen_rate
FROM finishes GROUP BY dealer_id
"""


def first_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first response times by channel and severity."""
    return history.first_response_times(Dataset(spark, data_dir).ticket_updates)


FIRST_RESPONSE_TIMES_SQL = f"""
WITH firsts AS (
    SELECT *, min(updated_at) FILTER (status <> 'Open' AND ({IS_WORKING} OR {IS_FINISHED}))
              OVER (PARTITION BY ticket_id) AS response
    FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at, delivery_id) = 1
)
SELECT channel, severity, count(*) AS tickets, count(response) AS responded,
       count(*) FILTER (response <= created_at + INTERVAL 1 HOUR) AS within_hour,
       avg(greatest({sql_elapsed_hours("created_at", "response")}, 0)) FILTER (response IS NOT NULL)
           AS avg_response_hours
FROM firsts WHERE created_at IS NOT NULL GROUP BY channel, severity
"""


def sla_net_of_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resolved tickets that breach their SLA after excluding time waiting on the customer."""
    dataset = Dataset(spark, data_dir)
    return history.sla_net_of_waiting(dataset.ticket_updates, dataset.sla_targets)


SLA_NET_OF_WAITING_SQL = f"""
WITH spans AS (
    SELECT ticket_id, status, updated_at AS since, lead(updated_at) {_IN_ORDER} AS until
    FROM {_VERSIONS}
), totals AS (
    SELECT ticket_id, severity, target_hours, {sql_micros("created_at", "resolved_at")} AS gross,
           coalesce(sum(greatest(0,
               {sql_micros("greatest(since, created_at)", "least(until, resolved_at)")}
           )) FILTER (spans.status = 'Waiting on Customer' AND until IS NOT NULL), 0) AS waiting
    FROM {CURRENT_VERSIONS} JOIN sla_targets USING (severity) JOIN spans USING (ticket_id)
    WHERE resolved_at >= created_at GROUP BY 1, 2, 3, 4
)
SELECT ticket_id, severity, gross / 3.6e9 AS gross_hours, waiting / 3.6e9 AS waiting_hours,
       (gross - waiting) / 3.6e9 AS net_hours,
       {sql_rounded_divide("(gross - waiting)", "36000000")} > target_hours * 100 AS breached_net
FROM totals
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, out-of-order and duplicate change feed deliveries by day and market."""
    return history.feed_lateness(Dataset(spark, data_dir).ticket_updates)


FEED_LATENESS_SQL = f"""
SELECT received_at::DATE AS received_date, market, count(*) AS deliveries,
       count(*) FILTER (lag > 3600) AS late, count(*) FILTER (newest > updated_at) AS out_of_order,
       count(*) FILTER (copy_no > 1) AS resent, max(lag) AS max_lag_seconds
FROM (
    SELECT *, {sql_micros("updated_at", "received_at")} // 1000000 AS lag,
           max(updated_at) OVER same_ticket AS newest, rank() OVER same_version AS copy_no
    FROM ticket_updates
    WINDOW same_ticket AS (PARTITION BY ticket_id ORDER BY received_at, delivery_id),
           same_version AS (PARTITION BY ticket_id, updated_at ORDER BY received_at, delivery_id)
) GROUP BY 1, 2
"""


def backlog_projection(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Project the number of existing tickets in each state over the next two weeks."""
    return snapshots.project_backlog(Dataset(spark, data_dir).ticket_updates, now)


BACKLOG_PROJECTION_SQL = f"""
WITH RECURSIVE states AS (SELECT unnest({list(snapshots.STATES)}) AS state),
daily AS (
    SELECT ticket_id, moment,
           CASE WHEN {IS_WORKING} THEN status WHEN {IS_FINISHED} THEN 'Done'
                ELSE 'Other' END AS state
    FROM {_sql_state_at(f"generate_series({NOW} - INTERVAL 30 DAY, {NOW}, INTERVAL 1 DAY)")}
), moves AS (
    SELECT a.state AS source, b.state AS target, count(*) AS n
    FROM daily a JOIN daily b ON a.ticket_id = b.ticket_id AND b.moment = a.moment + INTERVAL 1 DAY
    GROUP BY ALL
), rates AS (
    SELECT s.state AS source, t.state AS target,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY s.state),
                    (s.state = t.state)::INT) AS p
    FROM states s CROSS JOIN states t LEFT JOIN moves ON source = s.state AND target = t.state
), projection AS (
    SELECT 0 AS days_ahead, state AS ticket_state, count(ticket_id)::DOUBLE AS expected_tickets
    FROM states LEFT JOIN (FROM daily WHERE moment = {NOW}) USING (state) GROUP BY state
    UNION ALL
    SELECT days_ahead + 1, target, sum(expected_tickets * p)
    FROM projection JOIN rates ON source = ticket_state WHERE days_ahead < 14 GROUP BY 1, 2
)
SELECT * FROM projection
"""
