"""Generate a synthetic, deliberately dirty dataset that over-represents edge cases.

Low-cardinality values and coarse timestamps produce frequent ties, duplicates and boundary values.
Ticket, customer and vehicle IDs are skewed: each has one hot key with about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from tests.support import NOW, write_lines
from ticketlake.operators.sla import STANDARD_TARGET_HOURS
from ticketlake.schema import (
    FINISHED_STATUSES,
    MARKET_CALENDAR_SCHEMA,
    TIMESTAMP_FIELDS,
    ACTIVE_STATUSES,
)

_VALID_VALUES = {
    "severity": ["P1", "P2", "P3", "P4"],
    "status": [*ACTIVE_STATUSES, *FINISHED_STATUSES],
    "category": ["Brakes", "Chassis", "Powertrain", "Heating / Cooling"],
    "channel": ["Hotline", "Web Form", "Roadside"],
    "market": ["DE", "US", "KR"],
    "model_series": ["Arvo 2", "Elviqué"],
    "model_year": [2023, 2024],
}
_INVALID_VALUES = {
    "severity": [None, "", "p1", "Ｐ１", "ALL"],
    "status": [None, "", "closed", "Escalated"],
    "category": [None, "", "😀", "～", 'pasted "text"\nover two lines\\'],
    "channel": [None, "", "Hotline "],
    "market": ["", "de", "01", "a b/c=d%", "null"],
    "model_series": [None, "Elviqué"],
    "model_year": [0, -1, 9999],
}
_DEALERS = [None, "", "DLR-DE-009", *(f"DLR-DE-00{n}" for n in range(1, 7))]
_JITTER_MICROS = [
    0,
    0,
    0,
    0,
    1,
    -1,
    500_000,
    17_000_000,
    17_999_999,
    18_000_000,
    -18_000_000,
]
_DURATIONS_HOURS = [0, 0.5, 1, 4, 8, 24, 48, 72, 120, 168, 720, -1.5]
_TIMESTAMP_FORMATS = [
    "{:%Y-%m-%dT%H:%M:%S}+00:00",
    "{:%Y-%m-%dT%H:%M:%S.%f}Z",
    "{:%Y-%m-%d %H:%M:%S}",
    "{:%Y-%m-%dT%H:%M:%S.%f}789-05:30",
]
_INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2026-02-30T10:00:00",
    "2026-01-05",
    " 2026-01-05 10:00:00",
]

CALENDARS = [
    dict(zip(MARKET_CALENDAR_SCHEMA.names, row))
    for row in [
        (
            "DE",
            "Europe/Berlin",
            480,
            1080,
            [1, 2, 3, 4, 5],
            [date(2026, 3, n) for n in (8, 10)],
        ),
        ("JP", "Asia/Tokyo", 480, 1080, [1, 2, 3, 4, 5], []),
        ("US", "America/New_York", 0, 1440, [7, 1, 2, 3, 4, 5], [date(2026, 3, 30)]),
    ]
]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table in the dataset, keyed by table name."""
    rng = random.Random(seed)
    tickets = [_random_ticket(rng) for _ in range(900)]
    tickets += rng.choices(tickets, k=100)
    exported = (
        t for t in tickets if t["market"] in ("KR", "de") or rng.random() < 0.02
    )
    raw_tickets = [_to_raw_ticket(rng, ticket) for ticket in exported]
    raw_tickets = [row for row in raw_tickets if row["market"] != "DE"]
    return {
        "tickets": tickets,
        "tickets_raw": raw_tickets + raw_tickets[:10],
        "landing_lines": _generate_landed_lines(rng, tickets),
        "ticket_updates": _generate_deliveries(rng, tickets),
        "market_calendars": CALENDARS,
        "legacy_tickets": [_to_epoch_nanos(rng, ticket) for ticket in tickets],
        "sla_targets": [
            {"severity": severity, "target_hours": hours}
            for severity, hours in STANDARD_TARGET_HOURS.items()
        ],
        "field_values": [
            {"field_name": name, "field_value": str(value), "expected_share": share}
            for name, values in _VALID_VALUES.items()
            for value, share in zip(
                [*values, "unused"], [0.4, 0.3, 0.2, None, 0.0, 0.1]
            )
        ],
    }


def write_landing_folder(landing_dir: Path) -> None:
    """Write the ``landing_lines`` rows to their files under ``landing_dir``."""
    for file_name, lines in groupby(
        generate_dirty_tables()["landing_lines"], itemgetter("file_name")
    ):
        write_lines(landing_dir / file_name, (line["raw_line"] for line in lines))


def _random_label(rng, field_name):
    return rng.choice(
        _INVALID_VALUES[field_name]
        if rng.random() < 0.12
        else _VALID_VALUES[field_name]
    )


def _random_key(rng, prefix, cardinality):
    key_index = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
    return None if rng.random() < 0.04 else f"{prefix}{key_index:06d}"


def _add_random_duration(rng, timestamp):
    duration = timedelta(
        hours=rng.choice(_DURATIONS_HOURS), microseconds=rng.choice(_JITTER_MICROS)
    )
    return timestamp + duration


def _random_ticket(rng):
    day_offset = rng.choice(
        [rng.randrange(-100, 4), rng.randrange(-8, 2), -30, -24, -400]
    )
    created_at = _add_random_duration(
        rng, NOW + timedelta(days=day_offset, hours=rng.choice([0, 0, 2, 20]))
    )
    resolved_at = _add_random_duration(rng, created_at) if rng.random() < 0.6 else None
    return {name: _random_label(rng, name) for name in _VALID_VALUES} | {
        "ticket_id": _random_key(rng, "00000000-0000-4000-8000-000000", 400),
        "created_at": None if rng.random() < 0.04 else created_at,
        "updated_at": rng.choice(
            [
                None,
                created_at,
                created_at,
                resolved_at,
                _add_random_duration(rng, created_at),
            ]
        ),
        "resolved_at": resolved_at,
        "dealer_id": rng.choice(_DEALERS),
        "customer_id": _random_key(rng, "CUST-0000", 300),
        "vin_last6": _random_key(rng, "", 250),
        "sla_breached": rng.choice([None, True, True, False, False, False]),
    }


def _to_raw_ticket(rng, ticket):
    def format_timestamp(timestamp):
        if rng.random() < 0.05:
            return rng.choice(_INVALID_TIMESTAMPS)
        return timestamp and rng.choices(_TIMESTAMP_FORMATS, [1, 12, 1, 1])[0].format(
            timestamp
        )

    row = ticket | {name: format_timestamp(ticket[name]) for name in TIMESTAMP_FIELDS}
    return row | {
        name: None for name in ("market", "model_year") if rng.random() < 0.04
    }


def _to_epoch_nanos(rng, ticket):
    def to_perturbed_nanos(timestamp):
        micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        return rng.choice([1, 1, -1]) * (1000 * micros + rng.choice([0, 1, 999]))

    return ticket | {
        name: ticket[name] and to_perturbed_nanos(ticket[name])
        for name in TIMESTAMP_FIELDS
    }


def _generate_deliveries(rng, tickets):
    versions = []
    for ticket in tickets[:500]:
        version = ticket | {"ticket_id": ticket["ticket_id"] or "never-curated"}
        version["updated_at"] = ticket["created_at"] or datetime(2026, 2, 2)
        for _ in range(rng.randrange(1, 5)):
            versions += [version] * rng.choice([1, 1, 1, 2])
            changed_field = rng.choice(
                ["status", "status", "status", "severity", "market"]
            )
            version = version | {changed_field: _random_label(rng, changed_field)}
            version["updated_at"] = _add_random_duration(rng, version["updated_at"])
            if rng.random() < 0.3:
                version["resolved_at"] = version["updated_at"]
            if rng.random() < 0.08:
                version[
                    rng.choice(["market", "model_year", "created_at", "dealer_id"])
                ] = None
    delivery_ids = rng.sample(range(10 * len(versions)), len(versions))
    return [
        version
        | {
            "delivery_id": delivery_id,
            "received_at": _add_random_duration(rng, version["updated_at"]),
        }
        for delivery_id, version in zip(delivery_ids, versions)
    ]


def _generate_landed_lines(rng, tickets):
    schema_violations = [
        {"model_year": "2024"},
        {"model_year": 2024.5},
        {"model_year": 2**31},
    ]
    schema_violations += [{"vin_last6": 12340}, {"sla_breached": "Y"}]
    schema_violations += [{"Market": "FR"}, {"extra": {"a": [1]}}]

    def generate_line(allow_malformed):
        row = _to_raw_ticket(rng, rng.choice(tickets))
        if not allow_malformed:
            return json.dumps(row | {"model_year": 2024}, ensure_ascii=False)
        if rng.random() < 0.2:
            row |= rng.choice(schema_violations)
            del row[rng.choice(["status", "market"])]
        json_line = json.dumps(row)
        malformed_lines = [
            "",
            " \t",
            "null",
            json_line[:40],
            f"[{json_line}]",
            json_line + "x",
        ]
        return rng.choice([json_line] * 20 + malformed_lines)

    file_names = [
        "a.jsonl",
        "_b+c 1%.jsonl",
        "d:1.jsonl",
        "e.JSONL",
        "f.jsonl.tmp",
        "sub/g.jsonl",
    ]
    lines = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": NOW - timedelta(days=30, seconds=file_index - 1),
            "raw_line": generate_line(allow_malformed=file_index > 0),
        }
        for file_index, file_name in enumerate(file_names)
        for line_no in range(1, 81)
    ]
    redelivery_metadata = {"file_name": ".again:2.jsonl", "landed_at": NOW}
    return lines + [
        line | redelivery_metadata for line in lines if line["file_name"] == "d:1.jsonl"
    ]
