"""Data quality checks and repairs for the curated tickets."""

from datetime import datetime
from string import ascii_letters, digits

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import labels, quality, sampling
from ticketlake.plans import erasure, maintenance, publish
from ticketlake.queries.common import REPORTING_TIME, create_store
from ticketlake.queries.sql_parts import (
    CURATED_COLUMNS,
    CURRENT_VERSIONS,
    IS_FINISHED,
    IS_OPEN,
    IS_WORKING,
    LATEST_VERSION_WINDOW,
    NOW,
    TYPED_FROM_RAW,
    sql_elapsed_hours,
    sql_parse_timestamp,
)
from ticketlake.schema import (
    CURATED_SCHEMA,
    CURATED_FIELDS,
    ENUMERATED_FIELDS,
    LABEL_FIELDS,
    DISTRIBUTION_FIELDS,
    TIMESTAMP_FIELDS,
)
from ticketlake.sources.curated import TICKETS
from ticketlake.sources.dataset import Dataset


def _sql_values(fields: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS field_name, {name}::VARCHAR AS field_value FROM tickets"
        for name in fields
    )


def _sql_normalised_label(text: str) -> str:
    ascii_chars = ascii_letters + digits
    full_width_chars = "".join(
        chr(ord(char) + ord("Ａ") - ord("A")) for char in ascii_chars
    )
    whitespace_normalised = rf"trim(regexp_replace({text}, '[\s\pZ]+', ' ', 'g'))"
    return f"lower(nfc_normalize(translate({whitespace_normalised}, '{full_width_chars}', '{ascii_chars}')))"


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket field values that are not in the allowed lists, with row counts."""
    dataset = Dataset(spark, data_dir)
    return quality.domain_violations(dataset.tickets, dataset.field_values)


DOMAIN_VIOLATIONS_SQL = f"""
SELECT field_name, field_value, count(*) AS row_count
FROM ({_sql_values(ENUMERATED_FIELDS)}) ANTI JOIN field_values USING (field_name, field_value)
GROUP BY ALL
"""


def label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map non-canonical labels to the allowed values they match after normalisation."""
    dataset = Dataset(spark, data_dir)
    return labels.find_label_repairs(dataset.tickets, dataset.field_values)


LABEL_REPAIRS_SQL = f"""
SELECT field_name, seen.field_value, min(allowed.field_value) AS repaired_value, row_count
FROM (SELECT *, count(*) AS row_count FROM ({_sql_values(LABEL_FIELDS)}) GROUP BY ALL) seen
JOIN field_values allowed USING (field_name)
WHERE {_sql_normalised_label("seen.field_value")} = {_sql_normalised_label("allowed.field_value")}
GROUP BY 1, 2, 4 HAVING count(*) = 1 AND seen.field_value <> repaired_value
"""


def repaired_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets with repairable labels replaced by their canonical values."""
    dataset = Dataset(spark, data_dir)
    return labels.repair_labels(dataset.tickets, dataset.field_values)


_REPAIRED_LABELS = ", ".join(
    f"coalesce((SELECT repaired_value FROM repairs "
    f"WHERE field_name = '{name}' AND field_value = {name}), {name}) AS {name}"
    for name in LABEL_FIELDS
)
REPAIRED_TICKETS_SQL = f"""
WITH repairs AS ({LABEL_REPAIRS_SQL}) SELECT * REPLACE ({_REPAIRED_LABELS}) FROM tickets
"""


def id_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or malformed identifiers."""
    return quality.id_format_violations(Dataset(spark, data_dir).tickets)


ID_FORMAT_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT ticket_id, '{name}' AS field_name, {name} AS field_value,
           CASE WHEN {name} IS NULL THEN 'missing'
                WHEN NOT regexp_full_match({name}, '{pattern}') THEN 'format'
                WHEN {name == "dealer_id"} AND {name}[5:6] <> market THEN 'market' END AS reason
    FROM tickets WHERE reason IS NOT NULL
    """ for name, pattern in quality.ID_FORMATS.items())


def quality_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return a single-row summary of missing, inconsistent and duplicate ticket data."""
    return quality.quality_report(Dataset(spark, data_dir).tickets, now)


QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (resolved_at < created_at) AS resolved_before_created,
       count(*) FILTER (updated_at < created_at) AS updated_before_created,
       count(*) FILTER (created_at > {NOW}) AS created_in_future,
       count(*) FILTER ({IS_FINISHED} AND resolved_at IS NULL) AS done_without_resolved_at,
       count(resolved_at) FILTER ({IS_WORKING}) AS open_with_resolved_at,
       count(*) - count(created_at) AS null_created_at,
       count(*) - count(sla_breached) AS null_flag,
       count(ticket_id) - count(DISTINCT ticket_id) AS surplus_rows
FROM tickets
"""


def mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the observed and expected distributions of ticket field values."""
    dataset = Dataset(spark, data_dir)
    return quality.mix_drift(dataset.tickets, dataset.field_values)


MIX_DRIFT_SQL = f"""
WITH seen AS (SELECT *, count(*) AS n FROM ({_sql_values(DISTRIBUTION_FIELDS)}) GROUP BY ALL),
planned AS (SELECT * FROM field_values WHERE field_name IN {DISTRIBUTION_FIELDS})
SELECT *, observed_share - expected_share AS drift FROM (
    SELECT field_name, field_value, coalesce(n, 0) AS observed,
           observed / (SELECT nullif(count(*), 0) FROM tickets) AS observed_share,
           coalesce(expected_share, 0) AS expected_share
    FROM seen FULL JOIN planned USING (field_name, field_value)
)
"""


def timestamp_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw timestamps that parse successfully and those that would load as null."""
    return quality.timestamp_parse_report(Dataset(spark, data_dir).tickets_raw)


TIMESTAMP_PARSE_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT market, '{name}' AS column_name, count(*) - count(text) AS absent,
           count(moment) AS parsed, count(text) - count(moment) AS unreadable,
           min(moment) AS earliest, max(moment) AS latest
    FROM (SELECT market, {name} AS text, {sql_parse_timestamp(name)} AS moment FROM tickets_raw)
    GROUP BY market
    """ for name in TIMESTAMP_FIELDS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each ticket column."""
    return quality.profile_columns(Dataset(spark, data_dir).tickets)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name,
           coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
           count(value) AS distinct_count,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
           min(length(text))::INT AS min_length, max(length(text))::INT AS max_length
    FROM (
        SELECT {field.name} AS value, count(*) AS n,
               if({field.dataType.typeName() == "string"}, value::VARCHAR, NULL) AS text
        FROM tickets GROUP BY 1
    )
    """ for field in CURATED_SCHEMA)


def raw_curated_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets that differ between a fresh raw export and the curated table."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile(dataset.tickets_raw, dataset.tickets)


RAW_CURATED_RECONCILIATION_SQL = f"""
WITH raw AS (SELECT {TYPED_FROM_RAW} FROM tickets_raw),
curated AS (SELECT {CURATED_COLUMNS} FROM tickets WHERE market IN (SELECT market FROM raw)),
differing AS ((FROM raw EXCEPT FROM curated) UNION (FROM curated EXCEPT FROM raw))
SELECT ticket_id, coalesce(r.n, 0) AS raw_rows, coalesce(c.n, 0) AS curated_rows,
       CASE WHEN curated_rows = 0 THEN 'only_raw' WHEN raw_rows = 0 THEN 'only_curated'
            WHEN ticket_id IN (SELECT ticket_id FROM differing) THEN 'values_differ'
            WHEN raw_rows <> curated_rows THEN 'count_differs' END AS verdict
FROM (SELECT ticket_id, count(*) AS n FROM raw GROUP BY 1) r
FULL JOIN (SELECT ticket_id, count(*) AS n FROM curated GROUP BY 1) c USING (ticket_id)
WHERE ticket_id IS NOT NULL AND verdict IS NOT NULL
"""


def curated_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the curated table lags the change feed in each market."""
    dataset = Dataset(spark, data_dir)
    return quality.staleness_report(dataset.tickets, dataset.ticket_updates)


CURATED_STALENESS_SQL = f"""
SELECT market, count(*) AS feed_tickets, count(*) FILTER (NOT is_stored) AS missing,
       count(*) FILTER (is_stored AND coalesce(stored_at < updated_at, true)) AS outdated,
       avg({sql_elapsed_hours("stored_at", "updated_at")}) FILTER (stored_at < updated_at)
           AS avg_hours_behind
FROM (
    SELECT *, EXISTS (FROM tickets WHERE ticket_id = feed.ticket_id) AS is_stored,
           (SELECT max(t.updated_at) FROM tickets t WHERE t.ticket_id = feed.ticket_id) AS stored_at
    FROM {CURRENT_VERSIONS} feed
) GROUP BY market
"""


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid tickets, quarantine the rest, and return each row's validation result."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "validated")
    publish.publish_validated(dataset.tickets, dataset.field_values, store)
    return publish.validation_results(store)


_ANY_MISSING = " OR ".join(
    f"{name} IS NULL" for name in CURATED_FIELDS if name != "resolved_at"
)
_ANY_UNLISTED = " OR ".join(
    f"({name} IS NOT NULL AND {name}::VARCHAR NOT IN "
    f"(SELECT field_value FROM field_values WHERE field_name = '{name}'))"
    for name in ENUMERATED_FIELDS
)
VALIDATED_PUBLISH_SQL = f"""
SELECT ticket_id, updated_at, market, failed = '' AS published, nullif(failed, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        if({_ANY_MISSING}, 'missing', NULL), if({_ANY_UNLISTED}, 'domain', NULL),
        if(least(updated_at, resolved_at) < created_at, 'time_order', NULL),
        if(if(resolved_at IS NULL, {IS_FINISHED}, {IS_WORKING}), 'state', NULL)) AS failed
    FROM tickets
)
"""


def deduplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a curated table containing only the latest row for each ticket."""
    store = create_store(spark, "curated")
    maintenance.deduplicate(Dataset(spark, data_dir).tickets, store)
    return store.read(TICKETS)


_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("updated_at", *CURATED_FIELDS)
)
DEDUPLICATE_TICKETS_SQL = f"""
SELECT * FROM tickets
QUALIFY ticket_id IS NULL OR row_number() OVER (PARTITION BY ticket_id ORDER BY {_LATEST_FIRST}) = 1
"""


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the curated table with identifiers nulled for customers inactive for 30 days."""
    store = create_store(spark, "curated")
    store.overwrite(TICKETS, Dataset(spark, data_dir).tickets)
    erasure.erase_inactive_customer_ids(store, now)
    return store.read(TICKETS)


_RECENT = " OR ".join(f"{name} > {NOW} - INTERVAL 30 DAY" for name in TIMESTAMP_FIELDS)
ERASE_INACTIVE_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (live, stays) REPLACE (
    if(stays, customer_id, NULL) AS customer_id, if(stays, vin_last6, NULL) AS vin_last6
) FROM (
    SELECT *, if(customer_id IS NULL, live, bool_or(live) OVER (PARTITION BY customer_id)) AS stays
    FROM (SELECT *, coalesce({IS_OPEN} OR {_RECENT}, false) AS live FROM tickets)
)
"""


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the curated table and return the result."""
    dataset = Dataset(spark, data_dir)
    store = create_store(spark, "curated")
    store.overwrite(TICKETS, dataset.tickets)
    maintenance.upsert(dataset.ticket_updates, store)
    return store.read(TICKETS)


UPSERT_TICKETS_SQL = f"""
WITH candidates AS (
    SELECT {CURATED_COLUMNS} FROM ticket_updates WHERE model_year IS NOT NULL AND market <> ''
    QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW}) = 1
), applied AS (
    SELECT * FROM candidates c WHERE NOT EXISTS (
        SELECT 1 FROM tickets t WHERE t.ticket_id = c.ticket_id AND t.updated_at >= c.updated_at
    )
)
SELECT * FROM tickets ANTI JOIN applied USING (ticket_id) UNION ALL SELECT * FROM applied
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 25 finished tickets per market and severity for manual review."""
    return sampling.audit_sample(Dataset(spark, data_dir).tickets)


AUDIT_SAMPLE_SQL = f"""
SELECT market, severity, row_number() OVER (stratum ORDER BY sha256(ticket_id))::INT AS draw_no,
       ticket_id, count(*) OVER stratum / least(count(*) OVER stratum, 25) AS weight
FROM (
    SELECT DISTINCT market, severity, ticket_id FROM tickets
    WHERE {IS_FINISHED} AND ticket_id IS NOT NULL
)
WINDOW stratum AS (PARTITION BY market, severity) QUALIFY draw_no <= 25
"""
