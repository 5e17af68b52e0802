"""Tests for time arithmetic, rounding and the SLA rule, using hand-computed expected values."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, to_datetime, create_df, collect_tuples, make_ticket
from ticketlake.functions import clock, numbers
from ticketlake.operators import kpi, sla


def value(spark, expression):
    return collect_tuples(spark.range(1).select(expression.alias("value")))[0][0]


def make_timestamp_literal(text):
    return clock.timestamp_literal(to_datetime(text))


@pytest.mark.parametrize(
    "start, end, hours, days",
    [
        ("2026-01-01 00:59:00", "2026-01-01 01:01:00", 0, 0),
        ("2026-01-01 01:30:00", "2026-01-01 00:00:00", -1, 0),
        ("2026-01-01 10:00:00", "2026-01-03 09:00:00", 47, 1),
        ("2026-01-01 00:00:00.000001", "2026-01-02 00:00:00", 23, 0),
        ("2026-03-08 02:30:00", "2026-03-09 02:30:00", 24, 1),
    ],
)
def test_whole_hours_and_days_truncate_partial_units(spark, start, end, hours, days):
    assert (
        value(
            spark,
            clock.whole_hours(
                make_timestamp_literal(start), make_timestamp_literal(end)
            ),
        )
        == hours
    )
    assert (
        value(
            spark,
            clock.whole_days(
                make_timestamp_literal(start), make_timestamp_literal(end)
            ),
        )
        == days
    )


def test_parse_timestamp_is_strict(spark):
    valid_cases = {
        "2026-01-03T10:00:00+00:00": "2026-01-03 10:00:00",
        "2026-01-03T10:00:00+02:00": "2026-01-03 08:00:00",
        "2026-01-03T23:00:00-00:30": "2026-01-03 23:30:00",
        "2026-01-03 10:00:00Z": "2026-01-03 10:00:00",
        "2026-03-08T02:30:00": "2026-03-08 02:30:00",
        "2026-01-03T10:00:00.1234567": "2026-01-03 10:00:00.123456",
    }
    invalid_cases = ["", "n/a", "2026-01-03", "2026-01-03T10:00", "03.01.2026 10:00"]
    invalid_cases += [
        "2026-02-30T10:00:00",
        "2026-01-03T24:00:00",
        "2026-01-03T10:00:60",
    ]
    invalid_cases += ["2026-02-30T10:00:00+00:00", "2026-01-03+00:00"]
    invalid_cases += [
        "2026-01-03T10:00:00+0200",
        "2026-01-03T10:00:00+25:00",
        "0000-01-03T10:00:00",
    ]
    invalid_cases += [
        " 2026-01-03T10:00:00",
        "2026-01-03T10:00:00\n",
        "2026-01-03T10:00:00 UTC",
    ]
    input_df = spark.range(1).select(
        F.explode(F.lit([*valid_cases, *invalid_cases])).alias("text")
    )
    actual = dict(
        collect_tuples(
            input_df.select(
                "text", clock.parse_timestamp(F.col("text")).alias("parsed")
            )
        )
    )
    assert actual == {
        text: to_datetime(ts) for text, ts in valid_cases.items()
    } | dict.fromkeys(invalid_cases)


def test_format_timestamp_truncates_to_seconds(spark):
    formatted = clock.format_timestamp(
        make_timestamp_literal("2026-03-08 02:30:00.999999")
    )
    assert value(spark, formatted) == "2026-03-08T02:30:00+00:00"


def test_week_start_is_monday_across_year_boundary(spark):
    sunday_df = create_df(spark, [make_ticket(created_at="2026-01-04 23:59:59")])
    assert collect_tuples(sunday_df.select(clock.week_start("created_at"))) == [
        (date(2025, 12, 29),)
    ]


def test_to_naive_utc_converts_timezone_aware_datetime():
    assert (
        clock.to_naive_utc(datetime(2026, 4, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == NOW
    )


@pytest.mark.parametrize(
    "dividend, divisor, tenths",
    [(1, 4, 0.3), (-1, 4, -0.3), (29, 20, 1.5), (1, 30, 0.0), (0, 0, None)],
)
def test_ratio_to_tenths_rounds_half_away_from_zero(spark, dividend, divisor, tenths):
    assert (
        value(spark, numbers.ratio_to_tenths(F.lit(dividend), F.lit(divisor))) == tenths
    )


def test_sla_rule(spark):
    start = "2026-03-31 12:00:00"
    cases = [
        (dict(resolved_at="2026-03-31 16:00:17"), 4.0, False),
        (dict(resolved_at="2026-03-31 16:00:18"), 4.01, True),
        (dict(resolved_at="2026-03-31 16:30:00", status=None), 4.5, True),
        (dict(resolved_at="2026-03-31 11:59:42"), -0.01, False),
        (dict(created_at="2026-03-31 20:00:00"), None, False),
        (dict(created_at="2026-03-31 19:59:59.999999"), None, True),
        (dict(status="Closed"), None, False),
        (dict(status=None), None, False),
        (dict(severity="p1"), None, None),
        (dict(created_at=None), None, None),
    ]
    tickets = [
        make_ticket(
            **{"ticket_id": str(n), "severity": "P1", "created_at": start} | fields
        )
        for n, (fields, _, _) in enumerate(cases)
    ]
    flags_df = sla.compute_breach_flags(
        create_df(spark, tickets), sla.standard_targets(spark), NOW
    )
    actual = collect_tuples(flags_df.orderBy("ticket_id"), "elapsed_hours", "breached")
    assert actual == [(hours, breached) for _, hours, breached in cases]


def test_ticket_age_uses_current_time_by_default(spark):
    recent_df = create_df(
        spark,
        [make_ticket(created_at=clock.to_naive_utc() - timedelta(days=2, minutes=30))],
    )
    assert collect_tuples(
        kpi.enrich(recent_df), "hours_since_created", "days_open"
    ) == [(48, 2)]


def test_open_ticket_with_resolved_at_falls_in_oldest_age_bucket(spark):
    tickets = [
        make_ticket(created_at=NOW, resolved_at=NOW),
        make_ticket(created_at=NOW),
        make_ticket(status=None),
    ]
    buckets_df = kpi.open_age_buckets(create_df(spark, tickets), NOW)
    assert collect_tuples(buckets_df) == [("0-1 day", 1), ("7+ days", 1)]


def test_top_categories_breaks_ties_by_code_point_with_nulls_last(spark):
    tickets = [make_ticket(category=name) for name in (None, "😀", "～", "b", "B", "")]
    assert collect_tuples(
        kpi.top_categories(create_df(spark, tickets)), "category"
    ) == [(name,) for name in ("", "B", "b", "～", "😀")]
