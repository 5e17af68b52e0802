"""Edge-case tests for named queries, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from tests.support import (
    NOW,
    assert_same_rows,
    make_delivery,
    collect_tuples,
    make_ticket,
    write_dataset,
)
from ticketlake.queries.registry import QUERIES
from ticketlake.schema import WAITING

START = datetime(2026, 1, 5)  # A Monday.
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(name, columns, expected, **tables):
        result = QUERIES[name](spark, write_dataset(tmp_path, tables))
        assert_same_rows(collect_tuples(result, *columns.split()), expected)

    return assert_query_result


def make_status_deliveries(*status_changes, **fields):
    """Build one ticket's deliveries from (timestamp, status) pairs."""
    return [
        make_delivery(
            index, created_at=START, updated_at=timestamp, status=status, **fields
        )
        for index, (timestamp, status) in enumerate(status_changes)
    ]


def test_repeat_repair_gap_is_over_1_day_and_within_30_days(expect):
    gaps = {
        "day": DAY,
        "over a day": DAY + TICK,
        "month": 30 * DAY,
        "later": 30 * DAY + TICK,
    }
    tickets = [
        make_ticket(vin_last6=name, dealer_id=name, created_at=START) for name in gaps
    ] * 2
    tickets += [
        make_ticket(vin_last6=vin, dealer_id=None, created_at=START + gaps[vin])
        for vin in gaps
    ]
    expected = [
        ("day", 1, 0),
        ("over a day", 1, 1),
        ("month", 1, 1),
        ("later", 1, 0),
        (None, 4, 0),
    ]
    expect("repeat_repairs", "dealer_id visits comebacks", expected, tickets=tickets)


def test_episode_ends_after_gap_over_72_hours(expect):
    timestamps = [START, START + 72 * HOUR, START + 144 * HOUR + TICK]
    tickets = [
        make_ticket(ticket_id=str(timestamp), created_at=timestamp)
        for timestamp in timestamps
    ] * 2
    expected = [(timestamps[0], timestamps[1], 2), (timestamps[2], timestamps[2], 1)]
    expect(
        "customer_episodes", "started_at ended_at tickets", expected, tickets=tickets
    )


def test_detects_duplicate_submissions_within_60_minutes(expect):
    timestamps = {
        "a": START,
        "b": START,
        "c": START + HOUR,
        "d": START + 2 * HOUR + TICK,
    }
    tickets = [
        make_ticket(ticket_id=ticket_id, created_at=timestamp)
        for ticket_id, timestamp in timestamps.items()
    ] * 2
    columns = "ticket_id previous_ticket_id gap_seconds"
    expect(
        "double_submissions",
        columns,
        [("b", "a", 0), ("c", "b", 3600)],
        tickets=tickets,
    )


def test_backlog_is_counted_at_midnight(expect):
    tickets = [
        make_ticket(created_at=START, resolved_at=START + 3 * DAY),
        make_ticket(created_at=START - TICK, resolved_at=START + DAY - TICK),
    ]
    expected = [(date(2026, 1, day), 1, int(day == 7)) for day in (4, 5, 6, 7)]
    tables = {
        "tickets": tickets,
        "sla_targets": [{"severity": "P3", "target_hours": 48}],
    }
    expect("daily_backlog", "backlog_date backlog overdue", expected, **tables)


def test_tied_dealers_share_rank_and_low_volume_dealers_are_unranked(expect):
    counts_by_dealer = {
        "a": (20, 10),
        "b": (40, 20),
        "c": (20, 5),
        "small": (19, 19),
        None: (1, 1),
    }
    tickets = [
        make_ticket(dealer_id=dealer_id, sla_breached=index < breach_count)
        for dealer_id, (ticket_count, breach_count) in counts_by_dealer.items()
        for index in range(ticket_count)
    ]
    expected = [("a", 1, 0.55), ("b", 1, 0.55), ("c", 3, 0.55), ("small", None, 0.55)]
    columns = "dealer_id breach_rank market_breach_rate"
    expect("dealer_scorecard", columns, expected, tickets=tickets)


def test_series_case_and_whitespace_variants_do_not_conflict(expect):
    vehicles = [("respelt", "Arvo 2"), ("respelt", " arvo  2"), ("shared", "Elviqué")]
    vehicles += [("shared", "Arvo 2"), ("shared", "ARVO 2")]
    tables = {
        "tickets": [
            make_ticket(vin_last6=vin, model_series=series) for vin, series in vehicles
        ],
        "field_values": [{"field_name": "model_series", "field_value": "Arvo 2"}],
    }
    expected = [("shared", 2, 3, "Arvo 2", 2024, 2 / 3)]
    expect("vehicle_identity_conflicts", "", expected, **tables)


def test_lift_compares_model_to_overall_baseline(expect):
    issues = (
        [("x", "Brakes")] * 3 + [("x", "Doors"), ("y", "Brakes")] + [("y", "Doors")] * 3
    )
    tickets = [
        make_ticket(model_series=series, category=category, model_year=None)
        for series, category in issues
    ]
    expected = [("x", "Brakes", 1.5), ("x", "Doors", 0.5)]
    expected += [("y", "Brakes", 0.5), ("y", "Doors", 1.5)]
    expect("model_issue_lift", "model_series category lift", expected, tickets=tickets)


def test_quality_checks_use_strict_inequalities(expect):
    tickets = [
        make_ticket(created_at=NOW, updated_at=NOW, resolved_at=NOW, status="Closed"),
        make_ticket(created_at=NOW + TICK, updated_at=NOW, resolved_at=NOW),
        make_ticket(
            ticket_id=None, created_at=None, status="Resolved", sla_breached=None
        ),
    ]
    expect("quality_report", "", [(3, 1, 1, 1, 1, 1, 1, 1, 1)], tickets=tickets)


def test_cube_counts_distinct_customers_per_group(spark, tmp_path):
    tickets = [
        make_ticket(),
        make_ticket(market="US"),
        make_ticket(customer_id="other"),
        make_ticket(customer_id=None),
    ]
    cube_df = QUERIES["dashboard_cube"](
        spark, write_dataset(tmp_path, {"tickets": tickets})
    )
    actual = collect_tuples(
        cube_df.filter("grouped_by IN ('all', 'market')"),
        "market",
        "tickets",
        "customers",
    )
    assert_same_rows(actual, [(None, 4, 2), ("DE", 3, 2), ("US", 1, 1)])


def test_snapshot_includes_change_at_snapshot_time(expect):
    snapshot_at = datetime(2026, 3, 30)
    feed = make_status_deliveries(
        (snapshot_at - 14 * DAY + TICK, "Open"),
        (snapshot_at, "Resolved"),
        (snapshot_at, "Closed"),
    )
    expected = [
        (snapshot_at - 7 * DAY, "DE", "Open", 1),
        (snapshot_at, "DE", "Closed", 1),
    ]
    expect("weekly_status_snapshots", "", expected, ticket_updates=feed)


def test_time_in_status_accumulates_until_reporting_time(expect):
    statuses = {-9: "Open", -7: "Resolved", -4: "Open", -3: "In Progress", 5: "Closed"}
    feed = make_status_deliveries(
        *((NOW + hours * HOUR, status) for hours, status in statuses.items())
    )
    expected = [("P3", "Open", 1, 3.0, 3.0), ("P3", "In Progress", 1, 3.0, 3.0)]
    expect("time_in_status", "", expected, ticket_updates=feed)


def test_survival_censors_open_tickets_at_current_age(expect):
    tickets = [
        make_ticket(created_at=START, resolved_at=START + n * HOUR - TICK)
        for n in (2, 4)
    ]
    tickets += [make_ticket(created_at=NOW - n * HOUR) for n in (2, 3, -1)]
    expected = [("P3", 1, 4, 1, 0.75), ("P3", 3, 2, 1, 0.375)]
    expect("resolution_survival", "", expected, tickets=tickets)


def test_audit_sample_is_reproducible_from_ticket_ids(expect):
    ids = sorted(
        (f"t{n}" for n in range(50)),
        key=lambda ticket_id: sha256(ticket_id.encode()).hexdigest(),
    )
    tickets = [
        make_ticket(ticket_id=ticket_id, status="Closed") for ticket_id in ids
    ] * 2
    tickets.append(make_ticket(ticket_id="still open"))
    expected = [
        (draw_no, ticket_id, 2.0) for draw_no, ticket_id in enumerate(ids[:25], 1)
    ]
    expect("audit_sample", "draw_no ticket_id weight", expected, tickets=tickets)


# (hour offset, status) pairs: opened, waiting (reported twice), resolved, reopened, closed.
STATUS_CHANGES = [
    (0, "Open"),
    (1, WAITING),
    (3, WAITING),
    (5, "Resolved"),
    (6, "Open"),
    (8, "Closed"),
]
LIFECYCLE_EXPECTATIONS = {
    "ticket_status_history": (
        "period_no status valid_to",
        [
            (1, "Open", START + HOUR),
            (2, WAITING, START + 5 * HOUR),
            (3, "Resolved", START + 6 * HOUR),
            (4, "Open", START + 8 * HOUR),
            (5, "Closed", None),
        ],
    ),
    "status_transitions": (
        "",
        [
            ("Open", WAITING, 1, 0.5, 1.0),
            (WAITING, "Resolved", 1, 1.0, 4.0),
            ("Resolved", "Open", 1, 1.0, 1.0),
            ("Open", "Closed", 1, 0.5, 2.0),
        ],
    ),
    "reopen_rates": ("finished reopened", [(1, 1)]),
    "first_response_times": ("responded within_hour avg_response_hours", [(1, 1, 1.0)]),
    "sla_net_of_waiting": ("", [("t1", "P1", 8.0, 4.0, 4.0, False)]),
}


@pytest.mark.parametrize("name", LIFECYCLE_EXPECTATIONS)
def test_single_ticket_lifecycle(expect, name):
    status_changes = (
        (START + hours * HOUR, status) for hours, status in STATUS_CHANGES
    )
    feed = make_status_deliveries(
        *status_changes, severity="P1", resolved_at=START + 8 * HOUR
    )
    targets = [{"severity": "P1", "target_hours": 4}]
    expect(
        name, *LIFECYCLE_EXPECTATIONS[name], ticket_updates=feed, sla_targets=targets
    )


def test_delivery_is_late_when_delay_exceeds_3600_whole_seconds(expect):
    second = timedelta(seconds=1)
    feed = [
        make_delivery(1, START + HOUR, updated_at=START + HOUR),
        make_delivery(2, START + HOUR + second - TICK, updated_at=START),
        make_delivery(3, START + HOUR + second, updated_at=START),
    ]
    expect(
        "feed_lateness",
        "",
        [(START.date(), "DE", 3, 1, 2, 1, 3601)],
        ticket_updates=feed,
    )
