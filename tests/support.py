"""Shared helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ticketlake import schema
from ticketlake.sources.files import Folder
from ticketlake.sources.literal import create_literal_df

NOW = datetime(2026, 4, 1)

TABLES = {
    "tickets": schema.CURATED_SCHEMA,
    "tickets_raw": schema.RAW_SCHEMA,
    "landing_lines": schema.LANDED_LINE_SCHEMA,
    "ticket_updates": schema.DELIVERY_SCHEMA,
    "sla_targets": schema.SLA_TARGET_SCHEMA,
    "field_values": schema.FIELD_VALUE_SCHEMA,
    "market_calendars": schema.MARKET_CALENDAR_SCHEMA,
    "legacy_tickets": schema.columns(
        **{field.name: field.dataType for field in schema.CURATED_SCHEMA}
        | dict.fromkeys(schema.TIMESTAMP_FIELDS, schema.LONG)
    ),
}

# All tickets, dealers, customers and vehicles in the tests are synthetic.
_DEFAULT_TICKET = {
    "ticket_id": "t1",
    "created_at": "2026-03-10 08:00:00",
    "updated_at": "2026-03-10 09:00:00",
    "resolved_at": None,
    "severity": "P3",
    "status": "Open",
    "category": "Brakes",
    "channel": "Hotline",
    "market": "DE",
    "dealer_id": "DLR-DE-001",
    "customer_id": "CUST-00000000A1",
    "vin_last6": "012340",
    "model_series": "Elviqué",
    "model_year": 2024,
    "sla_breached": False,
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_raw_ticket(**overrides):
    """Return the default ticket with overrides applied, leaving timestamps as strings."""
    return _DEFAULT_TICKET | overrides


def make_ticket(**overrides):
    """Return the default ticket with overrides applied and timestamps parsed."""
    row = make_raw_ticket(**overrides)
    return row | {name: to_datetime(row[name]) for name in schema.TIMESTAMP_FIELDS}


def make_delivery(delivery_id, received_at=None, **overrides):
    row = make_ticket(**overrides)
    return {
        "delivery_id": delivery_id,
        "received_at": to_datetime(received_at) or row["updated_at"],
    } | row


def make_json_line(**overrides):
    return json.dumps(make_raw_ticket(**overrides), ensure_ascii=False)


def create_df(spark, records, table_schema=schema.CURATED_SCHEMA):
    return create_literal_df(
        spark, ([r[name] for name in table_schema.names] for r in records), table_schema
    )


def write_lines(path: Path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_table(path: Path, records, table_schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table_schema)), path)


def write_dataset(data_dir: Path, tables) -> str:
    for name, table_schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(data_dir)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    return [
        tuple(r.values()) for r in collect_dicts(df.select(*columns) if columns else df)
    ]


def list_data_files(directory):
    """Map each Parquet file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(directory).rglob("*.parquet")
    }


def to_local_path(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point error."""

    def sort_key(row):
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    def is_close(a, b):
        both_numeric = isinstance(a, float) and b is not None
        return a == b or both_numeric and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(collect_tuples(df), expected_rows)


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@contextmanager
def stopping_at_move(monkeypatch, number):
    """Raise ``SimulatedCrash`` just before the ``number``-th rename (1-based) in the block."""
    original_move = Folder.move
    call_counter = count(1)

    def move_or_crash(folder, source, target):
        if next(call_counter) == number:
            raise SimulatedCrash
        original_move(folder, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move", move_or_crash)
        yield
