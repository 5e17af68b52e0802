"""SLA breach, backlog and resolution time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import business_hours, resolution, sla, slices, trends
from ticketlake.plans import publish
from ticketlake.queries.common import (
    PERIOD_DAYS,
    REPORTING_TIME,
    trailing_date_range,
    create_store,
)
from ticketlake.queries.sql_parts import (
    BREACHED_COUNT,
    IS_WORKING,
    NOW,
    RESOLUTION_CENTIHOURS,
    RESOLUTION_HOURS,
    sql_elapsed_hours,
    sql_micros,
    sql_rounded_divide,
    sql_whole_hours,
)
from ticketlake.sources.dataset import Dataset

_TRAILING_DAYS = 28

_BREACH_RULE = f"""
CASE WHEN target_hours IS NULL OR created_at IS NULL THEN NULL
     WHEN resolved_at IS NOT NULL THEN {RESOLUTION_CENTIHOURS} > target_hours * 100
     ELSE coalesce({IS_WORKING}, false) AND {sql_elapsed_hours("created_at", NOW)} > target_hours END
"""


def sla_breach_flag(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Recompute each ticket's breach flag from the SLA rule, ignoring the stored flag."""
    dataset = Dataset(spark, data_dir)
    return sla.compute_breach_flags(dataset.tickets, dataset.sla_targets, now)


SLA_BREACH_FLAG_SQL = f"""
SELECT ticket_id, created_at, severity, status, target_hours,
       {RESOLUTION_CENTIHOURS} / 100 AS elapsed_hours, {_BREACH_RULE} AS breached
FROM tickets LEFT JOIN sla_targets USING (severity)
"""


def sla_flag_audit(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Audit the stored breach flags for missing, stale or incorrect values."""
    dataset = Dataset(spark, data_dir)
    return sla.audit_breach_flags(dataset.tickets, dataset.sla_targets, now)


SLA_FLAG_AUDIT_SQL = f"""
SELECT market, severity, count(*) - count(by_rule) AS unjudged,
       count(by_rule) FILTER (sla_breached IS NULL) AS flag_missing,
       count(*) FILTER (sla_breached = by_rule) AS agreed,
       count(*) FILTER (sla_breached < by_rule) AS missed,
       count(*) FILTER (sla_breached > by_rule) AS overstated
FROM (SELECT *, {_BREACH_RULE} AS by_rule FROM tickets LEFT JOIN sla_targets USING (severity))
GROUP BY market, severity
"""


def sla_at_risk_queue(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each dealer's ten active tickets that are closest to breaching their SLA."""
    dataset = Dataset(spark, data_dir)
    return sla.at_risk_queue(dataset.tickets, dataset.sla_targets, now)


SLA_AT_RISK_QUEUE_SQL = f"""
SELECT dealer_id,
       row_number() OVER (PARTITION BY dealer_id ORDER BY due_at, ticket_id)::INT AS queue_position,
       ticket_id, due_at, {sql_elapsed_hours(NOW, "due_at")} AS hours_left
FROM (
    SELECT dealer_id, ticket_id, min(created_at + to_hours(target_hours)) AS due_at
    FROM tickets JOIN sla_targets USING (severity)
    WHERE {IS_WORKING} AND resolved_at IS NULL AND ticket_id IS NOT NULL AND dealer_id IS NOT NULL
      AND created_at + to_hours(target_hours) >= {NOW}
    GROUP BY ALL
) QUALIFY queue_position <= 10
"""


def sla_target_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate breach rates with SLA targets at 50% to 200% of their current values."""
    dataset = Dataset(spark, data_dir)
    return sla.simulate_targets(dataset.tickets, dataset.sla_targets)


SLA_TARGET_WHAT_IF_SQL = f"""
SELECT market, severity, target_pct, any_value(target_hours) * target_pct / 100 AS trial_hours,
       count(*) AS resolved, count(*) FILTER (elapsed > target_hours * target_pct) AS breached,
       breached / resolved AS breach_rate
FROM (
    SELECT *, {RESOLUTION_CENTIHOURS} AS elapsed, unnest([50, 75, 100, 125, 150, 200]) AS target_pct
    FROM tickets JOIN sla_targets USING (severity)
) WHERE elapsed IS NOT NULL GROUP BY market, severity, target_pct
"""


def business_hours_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare breach counts measured in elapsed hours and in each market's business hours."""
    dataset = Dataset(spark, data_dir)
    return business_hours.summarise_breaches(
        dataset.tickets, dataset.sla_targets, dataset.market_calendars
    )


_OPEN_ON_DAY = sql_micros(
    "greatest(since, day + to_minutes(opens_minute))",
    "least(until, day + to_minutes(closes_minute))",
)
BUSINESS_HOURS_SLA_SQL = f"""
WITH spans AS (
    SELECT *, timezone(time_zone, timezone('UTC', created_at)) AS since,
           timezone(time_zone, timezone('UTC', resolved_at)) AS until
    FROM tickets JOIN sla_targets USING (severity) LEFT JOIN market_calendars USING (market)
    WHERE resolved_at >= created_at
), summed AS (
    SELECT *, if(time_zone IS NULL, NULL, (
        SELECT coalesce(sum(greatest({_OPEN_ON_DAY}, 0)), 0)
        FROM generate_series(since::DATE, until::DATE, INTERVAL 1 DAY) AS days(day)
        WHERE list_contains(working_days, isodow(day)) AND NOT list_contains(holidays, day::DATE)
    )) AS worked
    FROM spans
)
SELECT market, severity, count(*) AS resolved,
       avg({sql_elapsed_hours("created_at", "resolved_at")}) AS avg_hours,
       avg(worked / 3.6e9) AS avg_business_hours,
       count(*) FILTER ({RESOLUTION_CENTIHOURS} > target_hours * 100) AS breached,
       sum(({sql_rounded_divide("worked", "36000000")} > target_hours * 100)::INT)::BIGINT
           AS breached_business
FROM summed GROUP BY market, severity
"""


def daily_backlog(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Count unresolved and overdue tickets at the end of each day of the quarter."""
    dataset = Dataset(spark, data_dir)
    return sla.daily_backlog(
        dataset.tickets, dataset.sla_targets, *trailing_date_range(now)
    )


DAILY_BACKLOG_SQL = f"""
SELECT cutoff::DATE - 1 AS backlog_date, market, severity, count(*) AS backlog,
       count(*) FILTER ({sql_elapsed_hours("created_at", "cutoff")} > target_hours) AS overdue
FROM tickets LEFT JOIN sla_targets USING (severity)
JOIN generate_series(TIMESTAMP '2026-01-02', {NOW}, INTERVAL 1 DAY) AS days(cutoff)
  ON created_at < cutoff AND coalesce(resolved_at, cutoff) >= cutoff
GROUP BY ALL
"""


def breach_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 combinations of dealer, category, channel and model by excess breaches."""
    return slices.find_breach_hotspots(Dataset(spark, data_dir).tickets)


BREACH_HOTSPOTS_SQL = f"""
SELECT dealer_id, category, channel, model_series, count(*) AS tickets, {BREACHED_COUNT} AS breached,
       fsum(usual) AS expected, breached - expected AS excess
FROM (
    SELECT *, avg(sla_breached::INT) OVER (PARTITION BY severity) AS usual
    FROM tickets WHERE sla_breached IS NOT NULL
)
GROUP BY CUBE (dealer_id, category, channel, model_series)
HAVING grouping(dealer_id, category, channel, model_series) BETWEEN 1 AND 14
   AND (dealer_id IS NULL) = grouping(dealer_id) AND (category IS NULL) = grouping(category)
   AND (channel IS NULL) = grouping(channel) AND (model_series IS NULL) = grouping(model_series)
ORDER BY round(excess, 6) DESC, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST LIMIT 50
"""


def breach_rate_change(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Decompose the four-week change in breach rate by market and severity."""
    tickets = Dataset(spark, data_dir).tickets
    return trends.decompose_breach_rate_change(
        tickets, *trailing_date_range(now, _TRAILING_DAYS)
    )


BREACH_RATE_CHANGE_SQL = f"""
WITH taken AS (
    SELECT market, severity, created_at >= {NOW} - INTERVAL 28 DAY AS recent,
           coalesce(sla_breached, false)::INT AS breach
    FROM tickets WHERE created_at >= {NOW} - INTERVAL 56 DAY AND created_at < {NOW}
), cells AS (
    SELECT market, severity,
           count(*) FILTER (NOT recent) AS tickets_before,
           count(*) FILTER (recent) AS tickets_recent,
           avg(breach) FILTER (NOT recent) AS rate_before,
           avg(breach) FILTER (recent) AS rate_recent
    FROM taken GROUP BY market, severity
), shares AS (
    SELECT *, tickets_before / nullif(sum(tickets_before) OVER (), 0) AS share_before,
           tickets_recent / nullif(sum(tickets_recent) OVER (), 0) AS share_recent
    FROM cells
), usual AS (SELECT avg(rate) FROM (SELECT avg(breach) AS rate FROM taken GROUP BY recent))
SELECT * EXCLUDE (share_before, share_recent),
       coalesce(rate_recent - rate_before, 0) * (share_before + share_recent) / 2 AS rate_effect,
       (share_recent - share_before) * (list_avg([rate_before, rate_recent]) - (FROM usual))
           AS mix_effect
FROM shares
"""


def resolution_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time percentiles by market and severity."""
    return resolution.exact_percentiles(Dataset(spark, data_dir).tickets)


RESOLUTION_PERCENTILES_EXACT_SQL = f"""
SELECT market, severity, resolved,
       {", ".join(f"sorted[({p} * resolved + 99) // 100] AS p{p}_hours" for p in (50, 90, 95, 99))}
FROM (
    SELECT market, severity, count(*) AS resolved, list(hours ORDER BY hours) AS sorted
    FROM (SELECT *, {sql_elapsed_hours("created_at", "resolved_at")} AS hours FROM tickets)
    WHERE hours IS NOT NULL GROUP BY market, severity
)
"""


def resolution_survival(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Compute Kaplan-Meier curves of resolution hours, treating open tickets as right-censored."""
    return resolution.survival_curves(Dataset(spark, data_dir).tickets, now)


RESOLUTION_SURVIVAL_SQL = f"""
WITH spans AS (
    SELECT severity,
           {sql_whole_hours("created_at", f"coalesce(resolved_at, {NOW})")} AS duration_hours,
           count(*) AS ended, count(resolved_at) AS resolved
    FROM tickets WHERE coalesce(resolved_at, {NOW}) >= created_at GROUP BY ALL
), steps AS (
    SELECT severity, duration_hours,
           (SELECT sum(ended) FROM spans later WHERE later.severity IS NOT DISTINCT FROM s.severity
               AND later.duration_hours >= s.duration_hours)::BIGINT AS at_risk,
           resolved
    FROM spans s WHERE resolved > 0
)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY severity ORDER BY duration_hours)
          AS unresolved_share
FROM steps
"""


def approx_resolution_rollup(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Store daily summaries of resolution hours, and roll them up into 28-day percentiles."""
    tickets = Dataset(spark, data_dir).tickets
    summaries = publish.publish_resolution_summaries(
        tickets, create_store(spark, "summaries")
    )
    start_date, end_date = trailing_date_range(now, PERIOD_DAYS - _TRAILING_DAYS + 1)
    return resolution.trailing_percentiles(
        summaries, start_date, end_date, _TRAILING_DAYS
    )


APPROX_RESOLUTION_ROLLUP_SQL = f"""
SELECT day::DATE AS report_date, severity, count(*) AS resolved,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS median_res_hrs,
       list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_res_hrs
FROM (SELECT *, {RESOLUTION_HOURS} AS hours FROM tickets)
JOIN range(TIMESTAMP '2026-01-28', {NOW}, INTERVAL 1 DAY) AS days(day)
  ON resolved_at::DATE BETWEEN day::DATE - 27 AND day::DATE
WHERE hours IS NOT NULL GROUP BY 1, 2
"""
