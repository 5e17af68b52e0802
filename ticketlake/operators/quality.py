"""Data quality checks for tickets."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import hours_between, timestamp_literal, parse_timestamp
from ticketlake.functions.numbers import count_where, sum_where
from ticketlake.operators.grouping import explode_cases, global_aggregate
from ticketlake.operators.skew import prefilter_by_keys
from ticketlake.operators.versions import VERSION_ORDER, get_current_versions
from ticketlake.schema import (
    CURATED_FIELDS,
    ENUMERATED_FIELDS,
    DISTRIBUTION_FIELDS,
    TIMESTAMP_FIELDS,
)
from ticketlake.session import materialise
from ticketlake.sources.curated import from_raw
from ticketlake.sources.literal import create_literal_df

# Identifier patterns: a version 4 UUID, one of a market's eight dealers, a pseudonym of
# ten hexadecimal digits, and a VIN suffix (VINs never contain I, O or Q).
ID_FORMATS = {
    "ticket_id": r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}",
    "dealer_id": r"DLR-[A-Z]{2}-00[1-8]",
    "customer_id": r"CUST-[0-9A-F]{10}",
    "vin_last6": r"[0-9A-HJ-NPR-Z]{6}",
}

_FIELD_VALUE_COLUMNS = ["field_name", "field_value"]


def value_counts(tickets: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per ``field_name`` and ``field_value`` in a single scan."""
    as_strings = tickets.select(*(F.col(name).cast("string") for name in fields))
    unpivoted = as_strings.unpivot([], list(fields), *_FIELD_VALUE_COLUMNS)
    return unpivoted.groupBy(*_FIELD_VALUE_COLUMNS).agg(F.count("*").alias("row_count"))


def domain_violations(tickets: DataFrame, field_values: DataFrame) -> DataFrame:
    """Return invalid values of the enumerated fields, including null, with their row counts."""
    return value_counts(tickets, ENUMERATED_FIELDS).join(
        field_values, _FIELD_VALUE_COLUMNS, "left_anti"
    )


def mix_drift(tickets: DataFrame, field_values: DataFrame) -> DataFrame:
    """Compare the observed and expected share of each value of the ``DISTRIBUTION_FIELDS``."""
    expected = field_values.filter(F.col("field_name").isin(*DISTRIBUTION_FIELDS))
    return (
        value_counts(tickets, DISTRIBUTION_FIELDS)
        .join(expected, _FIELD_VALUE_COLUMNS, "full")
        .select(
            *_FIELD_VALUE_COLUMNS,
            F.coalesce("row_count", F.lit(0)).alias("observed"),
            F.try_divide("observed", global_aggregate(tickets, F.count("*"))).alias(
                "observed_share"
            ),
            F.coalesce("expected_share", F.lit(0.0)).alias("expected_share"),
        )
        .withColumn("drift", F.col("observed_share") - F.col("expected_share"))
    )


def id_format_violations(tickets: DataFrame) -> DataFrame:
    """Return one row per identifier that is missing, malformed, or names another market's dealer."""

    def build_check(name: str) -> dict[str, Column]:
        value = F.col(name)
        reason = F.when(value.isNull(), "missing").when(
            ~value.rlike(rf"\A{ID_FORMATS[name]}\z"), "format"
        )
        if name == "dealer_id":
            reason = reason.when(
                ~F.substring(value, 5, 2).eqNullSafe(F.col("market")), "market"
            )
        return {"field_name": F.lit(name), "field_value": value, "reason": reason}

    checked = tickets.select(
        "ticket_id", explode_cases([build_check(name) for name in ID_FORMATS])
    )
    return checked.filter(F.col("reason").isNotNull())


def quality_report(tickets: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one row counting duplicates and missing or inconsistent timestamps, statuses and flags."""
    created_at = F.col("created_at")
    checks = {
        "resolved_before_created": _is_before_creation("resolved_at"),
        "updated_before_created": _is_before_creation("updated_at"),
        "created_in_future": created_at > timestamp_literal(now),
        "done_without_resolved_at": _is_finished_without_resolution(),
        "open_with_resolved_at": _is_working_with_resolution(),
        "null_created_at": created_at.isNull(),
        "null_flag": F.col("sla_breached").isNull(),
    }
    # Count duplicates separately so that only the ID column is shuffled.
    id_counts = (
        tickets.filter(F.col("ticket_id").isNotNull()).groupBy("ticket_id").count()
    )
    duplicate_count = global_aggregate(
        id_counts, F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    )
    return tickets.agg(
        F.count("*").alias("total_rows"),
        *(count_where(condition).alias(name) for name, condition in checks.items()),
    ).withColumn("surplus_rows", duplicate_count)


def with_failed_checks(tickets: DataFrame, field_values: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the row's failed checks, or null if all pass."""
    checked, has_invalid_value = tickets, F.lit(False)
    for name in ENUMERATED_FIELDS:
        match_col = f"_listed_{name}"
        allowed = field_values.filter(F.col("field_name") == name)
        checked = checked.join(
            allowed.select(F.col("field_value").alias(match_col)),
            F.col(name).cast("string") == F.col(match_col),
            "left",
        )
        has_invalid_value |= F.col(name).isNotNull() & F.col(match_col).isNull()
    checks = {
        "missing": ~lifecycle.all_not_null(
            *(name for name in CURATED_FIELDS if name != "resolved_at")
        ),
        "domain": has_invalid_value,
        "time_order": _is_before_creation("updated_at")
        | _is_before_creation("resolved_at"),
        "state": _is_finished_without_resolution() | _is_working_with_resolution(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return checked.select(
        *tickets.columns, F.nullif(reasons, F.lit("")).alias("reasons")
    )


def timestamp_parse_report(raw: DataFrame) -> DataFrame:
    """Count null, parsed and unparseable timestamps in a raw export, per market and column."""
    cases = [
        {
            "column_name": F.lit(name),
            "is_absent": F.col(name).isNull(),
            "moment": parse_timestamp(F.col(name)),
        }
        for name in TIMESTAMP_FIELDS
    ]
    return (
        raw.select("market", explode_cases(cases))
        .groupBy("market", "column_name")
        .agg(
            count_where("is_absent").alias("absent"),
            F.count("moment").alias("parsed"),
            count_where(~F.col("is_absent") & F.col("moment").isNull()).alias(
                "unreadable"
            ),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
        )
    )


def reconcile(raw: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find tickets that differ between a raw export and the curated rows for the same markets.

    Both sides are counted per distinct row in one aggregation, which avoids the fan-out that
    duplicates would cause in a join.
    """
    exported_markets = materialise(raw.select("market").distinct())
    curated = tickets.join(exported_markets, "market", "left_semi")
    is_raw = F.col("is_raw")
    row_counts = (
        from_raw(raw)
        .withColumn("is_raw", F.lit(True))
        .unionByName(curated.withColumn("is_raw", F.lit(False)))
        .filter(F.col("ticket_id").isNotNull())
        .groupBy(*CURATED_FIELDS)
        .agg(
            count_where(is_raw).alias("raw_rows"),
            count_where(~is_raw).alias("curated_rows"),
        )
    )
    raw_count = F.sum("raw_rows")
    curated_count = F.sum("curated_rows")
    mismatch_type = (
        F.when(curated_count == 0, "only_raw")
        .when(raw_count == 0, "only_curated")
        .when(F.min(F.least("raw_rows", "curated_rows")) == 0, "values_differ")
        .when(raw_count != curated_count, "count_differs")
    )
    return (
        row_counts.groupBy("ticket_id")
        .agg(
            raw_count.alias("raw_rows"),
            curated_count.alias("curated_rows"),
            mismatch_type.alias("verdict"),
        )
        .filter(F.col("verdict").isNotNull())
    )


def staleness_report(tickets: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the feed's tickets that are missing or outdated in the curated table, per market."""
    curated_stats = (
        prefilter_by_keys(tickets, deliveries, "ticket_id")
        .groupBy("ticket_id")
        .agg(F.count("*").alias("stored_rows"), F.max("updated_at").alias("stored_at"))
    )
    is_missing = F.col("stored_rows").isNull()
    lag_hours = hours_between("stored_at", "updated_at")
    is_outdated = ~is_missing & (lag_hours.isNull() | (lag_hours > 0))
    return (
        get_current_versions(deliveries.select("ticket_id", *VERSION_ORDER, "market"))
        .join(curated_stats, "ticket_id", "left")
        .groupBy("market")
        .agg(
            F.count("*").alias("feed_tickets"),
            count_where(is_missing).alias("missing"),
            count_where(is_outdated).alias("outdated"),
            F.avg(F.when(is_outdated, lag_hours)).alias("avg_hours_behind"),
        )
    )


def profile_columns(tickets: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, most frequent value and string lengths.

    Columns of the same type are aggregated together, so each is read once without a cast to string.
    """
    cols_by_type = defaultdict(list)
    for name, dtype in tickets.dtypes:
        cols_by_type[dtype].append(name)
    placeholder_rows = [(name,) for name in tickets.columns]
    frequencies = create_literal_df(
        tickets.sparkSession, placeholder_rows, "column_name string"
    )
    for dtype, names in cols_by_type.items():
        unpivoted = tickets.unpivot([], names, "column_name", "value")
        frequencies = frequencies.unionByName(
            _group_by_frequency(unpivoted, is_text=dtype == "string"),
            allowMissingColumns=True,
        )
    is_not_null = F.col("is_set")
    count = F.col("count")
    return frequencies.groupBy("column_name").agg(
        sum_where(~is_not_null, count).alias("null_count"),
        sum_where(is_not_null, "values").alias("distinct_count"),
        F.coalesce(F.max(F.when(is_not_null, count)), F.lit(0)).alias("top_count"),
        F.max_by("text", F.when(is_not_null, count)).alias("top_value"),
        F.min("shortest").alias("min_length"),
        F.max("longest").alias("max_length"),
    )


def _group_by_frequency(unpivoted: DataFrame, is_text: bool) -> DataFrame:
    """Group each column's values by frequency, leaving few rows to search for the most frequent."""
    text = F.col("value") if is_text else F.lit(None).cast("string")
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name", F.col("value").isNotNull().alias("is_set"), "count")
        .agg(
            F.count("*").alias("values"),
            F.min(text).alias("text"),
            F.min(F.length(text)).alias("shortest"),
            F.max(F.length(text)).alias("longest"),
        )
    )


def _is_before_creation(col_name: str) -> Column:
    return F.col(col_name) < F.col("created_at")


def _is_finished_without_resolution() -> Column:
    return lifecycle.is_finished() & F.col("resolved_at").isNull()


def _is_working_with_resolution() -> Column:
    return lifecycle.is_working() & F.col("resolved_at").isNotNull()
