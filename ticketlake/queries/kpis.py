"""Queries for the enriched view, the ten KPIs and the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.clock import timestamp_literal
from ticketlake.operators import kpi, slices
from ticketlake.plans import dashboard, flow, star
from ticketlake.queries.common import (
    REPORTING_TIME,
    latest_month_start,
    create_catalog,
    create_store,
)
from ticketlake.queries.sql_parts import (
    BREACHED_COUNT,
    DAYS_OPEN,
    IS_OPEN,
    NOW,
    RESOLUTION_HOURS,
    sql_percentage,
    sql_rounded_divide,
    sql_whole_hours,
)
from ticketlake.sources.curated import TICKETS
from ticketlake.sources.dataset import Dataset


def tickets_enriched(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return every ticket with its age and resolution time."""
    return kpi.enrich(Dataset(spark, data_dir).tickets, now)


TICKETS_ENRICHED_SQL = f"""
SELECT *, {sql_whole_hours("created_at", f"coalesce(resolved_at, {NOW})")} AS hours_since_created,
       {RESOLUTION_HOURS} AS resolution_hours, {DAYS_OPEN} AS days_open
FROM tickets
"""


def kpi_daily_volume(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count tickets created on each of the last 30 days."""
    return kpi.daily_volume(Dataset(spark, data_dir).tickets, now)


KPI_DAILY_VOLUME_SQL = f"""
SELECT created_at::DATE AS ticket_date, count(*) AS ticket_count
FROM tickets WHERE created_at + INTERVAL 30 DAY >= {NOW} GROUP BY ALL ORDER BY 1
"""


def kpi_severity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of tickets by severity."""
    return kpi.severity_share(Dataset(spark, data_dir).tickets)


KPI_SEVERITY_SHARE_SQL = f"""
SELECT severity, cnt, {sql_percentage("cnt", "(SELECT count(*) FROM tickets)")} AS pct
FROM (SELECT severity, count(*) AS cnt FROM tickets GROUP BY ALL) ORDER BY 1 NULLS LAST
"""


def kpi_breach_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of tickets flagged as SLA breaches, by severity and overall."""
    return kpi.breach_by_severity(Dataset(spark, data_dir).tickets)


KPI_BREACH_BY_SEVERITY_SQL = f"""
SELECT *, {sql_percentage("breached", "total")} AS breach_pct FROM (
    SELECT false AS is_overall, severity, count(*) AS total, {BREACHED_COUNT} AS breached
    FROM tickets GROUP BY severity
    UNION ALL SELECT true, 'ALL', count(*), {BREACHED_COUNT} FROM tickets
) ORDER BY is_overall, severity NULLS LAST
"""


def kpi_resolution_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 95th percentile of resolution hours by severity."""
    return kpi.resolution_by_severity(Dataset(spark, data_dir).tickets)


KPI_RESOLUTION_BY_SEVERITY_SQL = f"""
SELECT severity, {sql_rounded_divide("10 * sum(hours)", "count(*)")} / 10 AS avg_res_hrs,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS median_res_hrs,
       list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_res_hrs
FROM (SELECT severity, {RESOLUTION_HOURS} AS hours FROM tickets)
WHERE hours IS NOT NULL GROUP BY severity ORDER BY 1 NULLS LAST
"""


def kpi_market_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and SLA breaches by market."""
    return kpi.market_volume(Dataset(spark, data_dir).tickets)


KPI_MARKET_VOLUME_SQL = f"""
SELECT market, count(*) AS tickets, {BREACHED_COUNT} AS sla_breaches
FROM tickets GROUP BY market ORDER BY 2 DESC, 1
"""


def kpi_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by ticket count."""
    return kpi.top_categories(Dataset(spark, data_dir).tickets)


KPI_TOP_CATEGORIES_SQL = """
SELECT category, count(*) AS cnt FROM tickets GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 5
"""


def kpi_open_age_buckets(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count open tickets by age bucket."""
    return kpi.open_age_buckets(Dataset(spark, data_dir).tickets, now)


KPI_OPEN_AGE_BUCKETS_SQL = f"""
SELECT ['0-1 day', '2-3 days', '4-7 days', '7+ days'][bucket] AS age_bucket,
       count(*) AS open_tickets
FROM (
    SELECT coalesce(1 + (age > 1)::INT + (age > 3)::INT + (age > 7)::INT, 4) AS bucket
    FROM (SELECT {DAYS_OPEN} AS age FROM tickets WHERE {IS_OPEN})
) GROUP BY bucket ORDER BY bucket
"""


def kpi_market_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by market and severity for the heat map."""
    return kpi.market_severity(Dataset(spark, data_dir).tickets)


KPI_MARKET_SEVERITY_SQL = """
SELECT market, severity, count(*) AS cnt FROM tickets GROUP BY ALL ORDER BY 1, 2 NULLS LAST
"""


def kpi_weekly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by creation week and current status."""
    return kpi.weekly_status(Dataset(spark, data_dir).tickets)


KPI_WEEKLY_STATUS_SQL = """
SELECT date_trunc('week', created_at)::TIMESTAMP AS week_start, status, count(*) AS cnt
FROM tickets GROUP BY ALL ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def kpi_open_p1_list(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return open P1 tickets, oldest first."""
    return kpi.open_critical_list(Dataset(spark, data_dir).tickets, now)


KPI_OPEN_P1_LIST_SQL = f"""
SELECT {", ".join(kpi.ACTION_LIST_FIELDS)}, {DAYS_OPEN} AS days_open
FROM tickets WHERE {IS_OPEN} AND severity = 'P1' ORDER BY 2 NULLS LAST
"""


def headline_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics shown at the top of the dashboard."""
    return kpi.headline_metrics(Dataset(spark, data_dir).tickets)


HEADLINE_TILES_SQL = f"""
SELECT count(*) AS tickets, {BREACHED_COUNT} AS breached,
       {sql_percentage(BREACHED_COUNT, "count(*)")} AS breach_pct,
       count({RESOLUTION_HOURS}) AS resolved, avg({RESOLUTION_HOURS}) AS avg_resolution_hours
FROM tickets
"""


def heatmap_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map counts pivoted by severity, with one row per market."""
    return kpi.market_severity_grid(Dataset(spark, data_dir).tickets)


HEATMAP_WIDE_SQL = """
SELECT market, count(*) FILTER (severity = 'P1') AS p1, count(*) FILTER (severity = 'P2') AS p2,
       count(*) FILTER (severity = 'P3') AS p3, count(*) FILTER (severity = 'P4') AS p4,
       count(*) - p1 - p2 - p3 - p4 AS other_severity
FROM tickets GROUP BY market ORDER BY market
"""


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Refresh the dashboard's stored datasets and return all their metrics."""
    store = create_store(spark, "dashboard")
    dashboard.refresh(Dataset(spark, data_dir).tickets, store, now)
    return dashboard.read_metrics(store)


DASHBOARD_REFRESH_SQL = f"""
SELECT 'daily' AS visual, created_at::DATE::VARCHAR AS label, NULL::VARCHAR AS sublabel,
       count(*)::DOUBLE AS figure FROM tickets GROUP BY 2
UNION ALL SELECT 'severity', severity, NULL, count(*) FROM tickets GROUP BY 2
UNION ALL SELECT 'market', market, NULL, count(*) FROM tickets GROUP BY 2
UNION ALL SELECT 'top_categories', category, NULL, cnt FROM ({KPI_TOP_CATEGORIES_SQL})
UNION ALL SELECT 'weekly', week_start::DATE::VARCHAR, status, cnt FROM ({KPI_WEEKLY_STATUS_SQL})
UNION ALL SELECT 'heatmap', market, severity, cnt FROM ({KPI_MARKET_SEVERITY_SQL})
UNION ALL SELECT 'p1_open', NULL, NULL, count(*) FROM ({KPI_OPEN_P1_LIST_SQL})
UNION ALL SELECT 'breach_rate', NULL, NULL, 100 * {BREACHED_COUNT} / nullif(count(*), 0) FROM tickets
UNION ALL SELECT 'avg_resolution', NULL, NULL, avg({RESOLUTION_HOURS}) FROM tickets
UNION ALL SELECT 'resolution_by_severity', severity, NULL, avg({RESOLUTION_HOURS})
          FROM tickets WHERE {RESOLUTION_HOURS} IS NOT NULL GROUP BY 2
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the dashboard's metrics for every combination of its four filters."""
    return slices.dashboard_cube(Dataset(spark, data_dir).tickets)


DASHBOARD_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(market) = 0, 'market', NULL), if(grouping(severity) = 0, 'severity', NULL),
           if(grouping(category) = 0, 'category', NULL), if(grouping(channel) = 0, 'channel', NULL)
       ), ''), 'all') AS grouped_by,
       market, severity, category, channel, count(*) AS tickets, {BREACHED_COUNT} AS breached,
       count(DISTINCT customer_id) AS customers, avg({RESOLUTION_HOURS}) AS avg_res_hrs
FROM tickets GROUP BY CUBE (market, severity, category, channel) HAVING count(*) > 0
"""


def publish_kpi_catalog(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Publish the ten KPI datasets to the catalog, then read them back by name and profile them."""
    store = create_store(spark, "published")
    catalog = create_catalog(spark)
    store.overwrite(TICKETS, Dataset(spark, data_dir).tickets)
    flow.publish_kpis(store, catalog, now)
    return flow.profile_kpis(store, catalog)


# Maps each dataset name to its reference SQL, label columns and metric columns.
_PROFILED = {
    "kpi_daily_volume": (KPI_DAILY_VOLUME_SQL, "ticket_date", "ticket_count"),
    "kpi_severity_share": (KPI_SEVERITY_SHARE_SQL, "severity", "cnt pct"),
    "kpi_breach_by_severity": (
        KPI_BREACH_BY_SEVERITY_SQL,
        "is_overall severity",
        "total breached breach_pct",
    ),
    "kpi_resolution_by_severity": (
        KPI_RESOLUTION_BY_SEVERITY_SQL,
        "severity",
        "avg_res_hrs",
    ),
    "kpi_market_volume": (KPI_MARKET_VOLUME_SQL, "market", "tickets sla_breaches"),
    "kpi_top_categories": (KPI_TOP_CATEGORIES_SQL, "category", "cnt"),
    "kpi_open_age_buckets": (KPI_OPEN_AGE_BUCKETS_SQL, "age_bucket", "open_tickets"),
    "kpi_market_severity": (KPI_MARKET_SEVERITY_SQL, "market severity", "cnt"),
    "kpi_weekly_status": (KPI_WEEKLY_STATUS_SQL, "week_start status", "cnt"),
    "kpi_open_p1_list": (
        KPI_OPEN_P1_LIST_SQL,
        " ".join(kpi.ACTION_LIST_FIELDS),
        "days_open",
    ),
}
PUBLISH_KPI_CATALOG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset_name, '{name}' AS column_name, count(*) AS row_count,
           count(DISTINCT {name}) AS distinct_count,
           {f"sum({name})" if name in metric_columns.split() else "NULL"}::DOUBLE AS column_sum
    FROM ({sql})
    """
    for dataset, (sql, label_columns, metric_columns) in _PROFILED.items()
    for name in f"{label_columns} {metric_columns}".split()
)


def ticket_star_schema(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Load the star schema up to the latest month, append the rest, and join facts to dimensions."""
    tickets = Dataset(spark, data_dir).tickets
    store = create_store(spark, "star")
    is_historical = (
        F.col("created_at") < timestamp_literal(latest_month_start(now))
    ).eqNullSafe(True)
    star.load_star_schema(tickets.filter(is_historical), store, "history")
    star.load_star_schema(tickets.filter(~is_historical), store, "latest month")
    return star.join_dimensions(store)
