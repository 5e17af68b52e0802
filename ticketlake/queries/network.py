"""Market, dealer, vehicle and customer queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import customers, dealers, trends, vehicles
from ticketlake.queries.common import PERIOD_DAYS, REPORTING_TIME, trailing_date_range
from ticketlake.queries.data_quality import REPAIRED_TICKETS_SQL
from ticketlake.queries.sql_parts import (
    BREACHED_COUNT,
    IS_OPEN,
    NOW,
    RESOLUTION_HOURS,
    sql_micros,
)
from ticketlake.sources.dataset import Dataset

_SPIKE_BASELINE_WEEKS = 4


def daily_volume_trend(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the quarter's daily volume, moving average and week-over-week change by market."""
    return trends.daily_volume_trend(
        Dataset(spark, data_dir).tickets, *trailing_date_range(now)
    )


DAILY_VOLUME_TREND_SQL = f"""
WITH volumes AS (SELECT market, created_at::DATE AS day, count(*) AS n FROM tickets GROUP BY ALL),
grid AS (
    SELECT market, unnest(range(TIMESTAMP '2026-01-01', {NOW}, INTERVAL 1 DAY))::DATE AS ticket_date
    FROM (SELECT DISTINCT market FROM tickets)
), sums AS (
    SELECT market, ticket_date, coalesce(sum(n) FILTER (day = ticket_date), 0)::BIGINT AS tickets,
           coalesce(sum(n) FILTER (ticket_date - day BETWEEN 0 AND 6), 0) / 7 AS avg_7d,
           sum(n) FILTER (day = ticket_date - 7) AS week_before
    FROM grid JOIN volumes USING (market) GROUP BY 1, 2
)
SELECT * EXCLUDE (week_before), (tickets - week_before) / week_before AS week_change FROM sums
"""


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's KPIs and breach rate rank within its market."""
    return dealers.build_scorecard(Dataset(spark, data_dir).tickets)


DEALER_SCORECARD_SQL = f"""
WITH per_dealer AS (
    SELECT market, dealer_id, count(*) AS tickets, count(*) FILTER ({IS_OPEN}) AS open_tickets,
           {BREACHED_COUNT} / count(*) AS breach_rate,
           (SELECT {BREACHED_COUNT} / count(*) FROM tickets WHERE market = t.market)
               AS market_breach_rate,
           avg({RESOLUTION_HOURS}) AS avg_res_hrs
    FROM tickets t WHERE dealer_id IS NOT NULL GROUP BY market, dealer_id
)
SELECT *, if(tickets >= 20, 1 + (
    SELECT count(*) FROM per_dealer worse
    WHERE worse.market = d.market AND worse.tickets >= 20 AND worse.breach_rate > d.breach_rate
), NULL)::INT AS breach_rank
FROM per_dealer d
"""


def dealer_queue_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dealer's queue depth at the time each ticket was created."""
    return dealers.queue_depth_at_arrival(Dataset(spark, data_dir).tickets)


DEALER_QUEUE_AT_ARRIVAL_SQL = """
SELECT ticket_id, dealer_id, created_at, (
    SELECT count(*) FROM tickets ahead
    WHERE ahead.dealer_id = t.dealer_id AND ahead.created_at < t.created_at
      AND coalesce(ahead.resolved_at, 'infinity') > t.created_at
) AS queue_length
FROM tickets t WHERE dealer_id IS NOT NULL AND created_at IS NOT NULL
"""


def repeat_repairs(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the first-time fix rate by dealer and category."""
    return vehicles.repeat_repairs(Dataset(spark, data_dir).tickets, now)


REPEAT_REPAIRS_SQL = f"""
WITH visits AS (
    SELECT DISTINCT vin_last6, category, created_at, dealer_id FROM tickets
    WHERE vin_last6 IS NOT NULL AND category IS NOT NULL
)
SELECT dealer_id, category, count(*) AS visits, count(*) FILTER (came_back) AS comebacks,
       1 - comebacks / count(*) AS fix_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM visits later
        WHERE later.vin_last6 = v.vin_last6 AND later.category = v.category
          AND later.created_at > v.created_at + INTERVAL 24 HOUR
          AND later.created_at <= v.created_at + INTERVAL 30 DAY
    ) AS came_back
    FROM visits v WHERE created_at <= {NOW} - INTERVAL 30 DAY
) GROUP BY 1, 2
"""


def vehicle_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly return rates for vehicle cohorts, grouped by the week first seen."""
    return vehicles.return_cohorts(Dataset(spark, data_dir).tickets)


VEHICLE_RETURN_COHORTS_SQL = """
WITH visits AS (
    SELECT vin_last6, date_trunc('week', created_at)::DATE AS week,
           date_trunc('week', min(created_at) OVER (PARTITION BY vin_last6))::DATE AS cohort_week
    FROM tickets WHERE vin_last6 IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT vin_last6) AS size FROM visits GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT vin_last6) AS vehicles, vehicles / any_value(size) AS cohort_share
FROM visits JOIN cohorts USING (cohort_week) GROUP BY 1, 2
"""


def vehicle_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs reported with more than one model."""
    dataset = Dataset(spark, data_dir)
    return vehicles.find_identity_conflicts(dataset.tickets, dataset.field_values)


VEHICLE_IDENTITY_CONFLICTS_SQL = f"""
SELECT vin_last6, count(*) OVER vehicle AS models, (sum(n) OVER vehicle)::BIGINT AS tickets,
       model_series AS usual_series, model_year AS usual_year,
       n / sum(n) OVER vehicle AS usual_share
FROM (
    SELECT vin_last6, model_series, model_year, count(*) AS n FROM ({REPAIRED_TICKETS_SQL})
    WHERE vin_last6 IS NOT NULL AND model_series IS NOT NULL GROUP BY ALL
)
WINDOW vehicle AS (PARTITION BY vin_last6)
QUALIFY models > 1 AND rank() OVER (vehicle ORDER BY n DESC, model_series DESC, model_year DESC) = 1
"""


def defect_spikes(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Detect spikes in daily ticket volume by model series and category."""
    start_date, end_date = trailing_date_range(
        now, PERIOD_DAYS - 7 * _SPIKE_BASELINE_WEEKS
    )
    tickets = Dataset(spark, data_dir).tickets
    return trends.detect_defect_spikes(
        tickets, start_date, end_date, _SPIKE_BASELINE_WEEKS
    )


DEFECT_SPIKES_SQL = """
WITH volumes AS (
    SELECT model_series, category, created_at::DATE AS ticket_date,
           count(DISTINCT ticket_id) AS tickets
    FROM tickets WHERE model_series IS NOT NULL AND category IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(tickets), 0) / 4 FROM volumes past
        WHERE past.model_series = v.model_series AND past.category = v.category
          AND v.ticket_date - past.ticket_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM volumes v WHERE ticket_date BETWEEN '2026-01-29' AND '2026-03-31'
)
SELECT *, (tickets - baseline) / sqrt(baseline + 1) AS score
FROM compared WHERE score >= 3 AND tickets >= 1.5 * baseline
"""


def model_issue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's lift by model series and year, relative to all vehicles."""
    return vehicles.issue_lift(Dataset(spark, data_dir).tickets)


MODEL_ISSUE_LIFT_SQL = """
SELECT model_series, model_year, category, count(*) AS tickets,
       count(DISTINCT vin_last6) AS vehicles,
       count(*) / sum(count(*)) OVER (PARTITION BY model_series, model_year) AS share,
       share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY category) AS lift
FROM tickets WHERE model_series IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
"""


def category_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for categories that co-occur on the same vehicle."""
    return vehicles.mine_association_rules(Dataset(spark, data_dir).tickets)


CATEGORY_ASSOCIATIONS_SQL = """
WITH seen AS (
    SELECT DISTINCT vin_last6, category FROM tickets
    WHERE vin_last6 IS NOT NULL AND category IS NOT NULL
), premises AS (
    SELECT *, count(*) OVER (PARTITION BY first_category, second_category) AS with_premise FROM (
        SELECT vin_last6, category AS first_category, NULL::VARCHAR AS second_category FROM seen
        UNION ALL SELECT vin_last6, a.category, b.category
        FROM seen a JOIN seen b USING (vin_last6) WHERE a.category < b.category
    )
), implied AS (
    SELECT vin_last6, category AS implied_category,
           count(*) OVER (PARTITION BY category) AS with_implied
    FROM seen
), fleet AS (SELECT count(DISTINCT vin_last6) AS size FROM seen)
SELECT first_category, second_category, implied_category, count(*) AS vehicles,
       vehicles / any_value(with_premise) AS confidence,
       confidence / (any_value(with_implied) / (FROM fleet)) AS lift
FROM premises JOIN implied USING (vin_last6)
WHERE implied_category <> first_category AND implied_category IS DISTINCT FROM second_category
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND count(*) * 1000 >= (FROM fleet)
"""


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets created within an hour of the previous report of the same issue."""
    return customers.double_submissions(Dataset(spark, data_dir).tickets)


DOUBLE_SUBMISSIONS_SQL = f"""
SELECT customer_id, vin_last6, category, ticket_id, lag(ticket_id) OVER issue AS previous_ticket_id,
       {sql_micros("lag(raised_at) OVER issue", "raised_at")} // 1000000 AS gap_seconds
FROM (
    SELECT customer_id, vin_last6, category, ticket_id, min(created_at) AS raised_at FROM tickets
    WHERE COLUMNS('ticket_id|customer_id|vin_last6|category|created_at') IS NOT NULL GROUP BY ALL
)
WINDOW issue AS (PARTITION BY customer_id, vin_last6, category ORDER BY raised_at, ticket_id)
QUALIFY raised_at <= lag(raised_at) OVER issue + INTERVAL 60 MINUTE
"""


def customer_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each customer's tickets and return effort metrics per session."""
    return customers.sessionise_tickets(Dataset(spark, data_dir).tickets)


CUSTOMER_EPISODES_SQL = """
WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
                           + INTERVAL 72 HOUR AS after_gap
    FROM tickets WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY created_at)
                  AS episode
    FROM gaps
)
SELECT customer_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(DISTINCT ticket_id) AS tickets, count(DISTINCT channel) AS channels,
       count(DISTINCT vin_last6) AS vehicles, coalesce(bool_or(sla_breached), false) AS any_breach
FROM numbered GROUP BY customer_id, episode
"""


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and vehicle counts by market and week, and overall."""
    return customers.estimate_distinct_reach(Dataset(spark, data_dir).tickets)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: fleets and other customers with at least 0.2% of all tickets."""
    return customers.find_heavy_hitters(Dataset(spark, data_dir).tickets)


APPROX_HEAVY_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS estimated_tickets, sum(count(*)) OVER ()::BIGINT AS total_tickets
FROM tickets WHERE customer_id IS NOT NULL GROUP BY 1
QUALIFY estimated_tickets * 500 >= total_tickets
"""


def customer_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by shared vehicles (households, fleets, successive owners)."""
    return customers.group_customers_by_shared_vehicles(
        Dataset(spark, data_dir).tickets
    )


CUSTOMER_VEHICLE_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, vin_last6 FROM tickets WHERE customer_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM links a JOIN links b USING (vin_last6)
), reach AS (
    SELECT DISTINCT customer_id, customer_id AS reached FROM links
    UNION SELECT customer_id, other FROM reach JOIN neighbours ON reached = one
), members AS (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY 1)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_customers,
           count(DISTINCT vin_last6) AS group_vehicles
    FROM members JOIN links USING (customer_id) GROUP BY 1
) USING (group_id)
"""
