"""Test the analytical operators on small inputs whose results can be verified by hand."""

from datetime import date

import pytest

from tests.made_up import CALENDARS
from tests.support import make_delivery, create_df, collect_tuples, make_ticket
from ticketlake import schema
from ticketlake.operators import business_hours, history, labels, sla, trends
from ticketlake.sources.literal import create_literal_df


def test_repairs_only_unambiguous_misspellings(spark):
    allowed_values = ["Web Form", "Coupé", "P1", "app", "APP"]
    field_values_df = create_literal_df(
        spark, [("channel", v, None) for v in allowed_values], schema.FIELD_VALUE_SCHEMA
    )
    # Synthetic labels with deliberate misspellings.
    repairable = {" web  FORM\t": "Web Form", "COUPÉ": "Coupé", "Ｐ１": "P1"}
    unchanged = [None, "", "Coupe", "WebForm", "App", "app", "P1"]
    tickets = [
        make_ticket(ticket_id=label, channel=label)
        for label in [*repairable, *unchanged]
    ]
    repaired_df = labels.repair_labels(create_df(spark, tickets), field_values_df)
    assert repaired_df.dtypes == create_df(spark, []).dtypes
    expected = repairable | {label: label for label in unchanged}
    assert dict(collect_tuples(repaired_df, "ticket_id", "channel")) == expected


def test_shift_toward_critical_tickets_is_attributed_to_mix_effect(spark):
    def make_weekly_tickets(created_at, n_critical, n_routine):
        breached_ticket = make_ticket(
            created_at=created_at, severity="P1", sla_breached=True
        )
        return [breached_ticket] * n_critical + [
            make_ticket(created_at=created_at)
        ] * n_routine

    tickets_df = create_df(
        spark,
        make_weekly_tickets("2026-03-02 00:00:00", 1, 9)
        + make_weekly_tickets("2026-03-15 23:00:00", 4, 6),
    )
    decomposition_df = trends.decompose_breach_rate_change(
        tickets_df, date(2026, 3, 9), date(2026, 3, 15)
    )
    rate_effects, mix_effects = zip(
        *collect_tuples(decomposition_df, "rate_effect", "mix_effect")
    )
    assert rate_effects == (0, 0)
    assert sum(mix_effects) == pytest.approx(0.4 - 0.1)


def test_effects_sum_to_total_change_when_groups_differ_between_periods(spark):
    baseline = [("DE", True), ("DE", False), ("DE", None), ("gone", True)]
    recent = [("DE", True), ("DE", True), ("DE", False), ("new", True), ("new", True)]
    tickets = [
        make_ticket(created_at=created_at, market=market, sla_breached=breached)
        for created_at, period in {"2026-03-01": baseline, "2026-03-02": recent}.items()
        for market, breached in period
    ]
    decomposition_df = trends.decompose_breach_rate_change(
        create_df(spark, tickets), date(2026, 3, 2), date(2026, 3, 2)
    )
    effects = collect_tuples(decomposition_df, "rate_effect", "mix_effect")
    assert sum(map(sum, effects)) == pytest.approx(4 / 5 - 2 / 4)


def test_escalation_time_is_measured_from_initial_to_first_higher_severity(spark):
    severity_by_time = {
        "08:00": None,
        "09:00": "P3",
        "10:00": "P4",
        "11:30": "P2",
        "15:00": "P1",
    }
    deliveries = [
        make_delivery(-index, updated_at=f"2026-03-10 {time}", severity=severity)
        for index, (time, severity) in enumerate(severity_by_time.items())
    ]
    result_df = history.count_escalations(
        create_df(
            spark,
            [*deliveries, make_delivery(1, ticket_id="t2")],
            schema.DELIVERY_SCHEMA,
        )
    )
    assert collect_tuples(result_df) == [("Brakes", "P3", 2, 1, 1, 0.5, 2.5)]


@pytest.mark.parametrize(
    "market, created_at, resolved_at, hours",
    [
        (
            "DE",
            "2026-03-27 16:00",
            "2026-03-30 07:30",
            2.5,
        ),  # Spans the weekend DST starts.
        ("DE", "2026-03-21 10:00", "2026-03-22 15:00", 0),
        (
            "JP",
            "2026-03-01 22:00",
            "2026-03-09 00:00",
            51,
        ),  # Sunday in UTC is Monday in Tokyo.
        (
            "DE",
            "2026-03-06 16:00",
            "2026-03-11 08:00",
            12,
        ),  # Holidays on a Sunday and a Tuesday.
        (
            "ZZ",
            "2026-03-02 10:00",
            "2026-03-02 11:00",
            None,
        ),  # No calendar, but still reported.
    ],
)
def test_business_hours_use_market_time_zone_and_calendar(
    spark, market, created_at, resolved_at, hours
):
    tickets_df = create_df(
        spark,
        [make_ticket(market=market, created_at=created_at, resolved_at=resolved_at)],
    )
    calendars_df = create_df(spark, CALENDARS, schema.MARKET_CALENDAR_SCHEMA)
    result_df = business_hours.summarise_breaches(
        tickets_df, sla.standard_targets(spark), calendars_df
    )
    assert collect_tuples(result_df, "avg_business_hours") == [(hours,)]
