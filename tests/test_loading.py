"""Integration tests for export, load, catalog and the end-to-end pipeline on a real filesystem."""

import json
import uuid
from datetime import timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.support import (
    NOW,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    make_json_line,
    make_raw_ticket,
    collect_tuples,
    stopping_at_move,
    make_ticket,
    write_lines,
)
from ticketlake import schema
from ticketlake.functions.clock import to_naive_utc
from ticketlake.operators import kpi
from ticketlake.plans import dashboard, export, flow, load
from ticketlake.plans.maintenance import RowCountMismatchError
from ticketlake.queries.sql_parts import PARSED_LINES, TYPED_FROM_RAW
from ticketlake.sources.catalog import TicketCatalog
from ticketlake.sources.curated import TICKETS, read_market
from ticketlake.sources.dataset import Dataset
from ticketlake.sources.store import Table

LOADED_SQL = f"SELECT {TYPED_FROM_RAW} FROM {PARSED_LINES} WHERE outcome = 'written'"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def tangled_folder(folder):
    made_up.write_landing_folder(folder)
    return folder


@pytest.fixture
def catalog(spark):
    return TicketCatalog(spark, f"test_{uuid.uuid4().hex}")


def test_export_writes_batched_jsonl_with_all_fields(spark, folder):
    tickets = [
        make_ticket(ticket_id=str(n), category="車 🚗", sla_breached=n < 2)
        for n in range(7)
    ]
    report = export.export_tickets(
        create_df(spark, tickets).coalesce(1), folder, batch_size=3
    )
    file_contents = [
        path.read_text() for path in sorted(folder.glob(report.file_pattern))
    ]
    assert sorted(text.count("\n") for text in file_contents) == [1, 3, 3]
    first_line = file_contents[0].splitlines()[0]
    assert list(json.loads(first_line)) == list(schema.TICKET_FIELDS)
    assert (
        '"resolved_at":null' in first_line
        and "車 🚗" in first_line
        and "T08:00:00+00:00" in first_line
    )
    assert (report.tickets, report.files, report.breach_pct) == (7, 3, 28.6)
    assert report.tickets_per_severity == {"P3": 7}


def test_export_does_not_rename_files_on_driver(spark, folder, monkeypatch):
    with stopping_at_move(monkeypatch, 1):
        assert (
            export.export_tickets(
                create_df(spark, [make_ticket()] * 20), folder, 1
            ).files
            == 20
        )


def test_replace_markets_overwrites_matching_partitions_and_quarantines_invalid_rows(
    spark, store
):
    store.overwrite(
        TICKETS, create_df(spark, [make_ticket(market=m) for m in ("KR", "kr", "DE")])
    )
    de_files_before = list_data_files(f"{store.path(TICKETS)}/market=DE")
    raw_tickets = [
        make_raw_ticket(ticket_id="t2", market="KR"),
        make_raw_ticket(model_year=None),
        make_raw_ticket(market=""),
    ]
    for _ in range(2):
        report = load.replace_markets(
            create_df(spark, raw_tickets, schema.RAW_SCHEMA), store
        )
    assert report == load.LoadReport(
        0, 1, {"KR": 1}, {"bad_model_year": 1, "no_market": 1}
    )
    assert store.read(load.REJECTED_ROWS).count() == 2
    load.replace_markets(create_df(spark, [], schema.RAW_SCHEMA), store)
    actual_rows = sorted(collect_tuples(store.read(TICKETS), "market", "ticket_id"))
    assert actual_rows == [("DE", "t1"), ("KR", "t2"), ("kr", "t1")]
    assert list_data_files(f"{store.path(TICKETS)}/market=DE") == de_files_before


@pytest.mark.parametrize(
    "kind", ["datetime64[ns, UTC]", "datetime64[us, UTC]", "datetime64[us]"]
)
def test_import_table_reads_parquet_written_by_pandas(spark, store, tmp_path, kind):
    tickets = [
        make_ticket(market="01", created_at="2026-03-08 02:30:00.000001"),
        make_ticket(market="02"),
    ]
    pandas_df = pd.DataFrame(tickets).astype(
        dict.fromkeys(schema.TIMESTAMP_FIELDS, str)
    )
    pandas_df = pandas_df.replace("None", None).astype(
        dict.fromkeys(schema.TIMESTAMP_FIELDS, kind)
    )
    pandas_df.to_parquet(tmp_path / "foreign", partition_cols=["market"])
    store.overwrite(
        TICKETS,
        create_df(
            spark, [make_ticket(market="01", ticket_id="replaced"), make_ticket()]
        ),
    )

    report = load.import_table(str(tmp_path / "foreign"), store)
    assert report.rows_per_market == {"01": 1, "02": 1}
    assert_same_rows(
        collect_tuples(store.read(TICKETS)),
        collect_tuples(create_df(spark, [*tickets, make_ticket()])),
    )


def test_read_market_prunes_other_partitions(spark, store):
    store.overwrite(
        TICKETS, create_df(spark, [make_ticket(market=m) for m in ("DE", "de")])
    )
    for path in list_data_files(f"{store.path(TICKETS)}/market=de"):
        path.write_bytes(b"deliberately corrupted for the test")
    assert collect_tuples(read_market(store, "DE"), "market") == [("DE",)]
    assert collect_tuples(read_market(store, "FR")) == []


def test_enriched_view_matches_enrich_output(
    spark, store, folder, catalog, tangled_data
):
    tickets_df = Dataset(spark, tangled_data).tickets
    store.overwrite(TICKETS, tickets_df)
    catalog.register(folder, store.path(TICKETS), NOW)
    expected_df = kpi.enrich(tickets_df, NOW)
    assert catalog.enriched().dtypes == expected_df.dtypes
    assert_same_rows(collect_tuples(catalog.enriched()), collect_tuples(expected_df))
    assert spark.table(catalog.raw_table).schema == schema.RAW_SCHEMA


def test_reregistering_discovers_new_partitions_without_modifying_data(
    spark, store, tmp_path, catalog
):
    raw_dir = tmp_path / "it's raw"
    recent_ticket = make_ticket(
        created_at=to_naive_utc() - timedelta(hours=3, minutes=30)
    )
    store.overwrite(TICKETS, create_df(spark, [recent_ticket]))
    catalog.register(raw_dir, store.path(TICKETS))
    assert collect_tuples(catalog.enriched(), "hours_since_created") == [(3,)]

    store.overwrite_partitions(
        TICKETS, create_df(spark, [make_ticket(market="01")] * 2)
    )
    write_lines(raw_dir / "a.jsonl", [make_json_line()])
    files_before = list_data_files(store.path(TICKETS))
    catalog.register(raw_dir, store.path(TICKETS))
    counts = collect_tuples(catalog.market_counts())
    assert counts == [("enriched", "01", 2), ("enriched", "DE", 1), ("raw", "DE", 1)]
    assert list_data_files(store.path(TICKETS)) == files_before
    with pytest.raises(ValueError, match="already registered"):
        catalog.register(tmp_path / "elsewhere", store.path(TICKETS))


def test_pipeline_resumes_after_crash_without_reloading(
    store, tangled_folder, tangled_data, catalog, monkeypatch
):
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, 7):
        flow.run_pipeline(tangled_folder, store, catalog, NOW)
    files_before = list_data_files(store.path(TICKETS))
    report = flow.run_pipeline(tangled_folder, store, catalog, NOW)
    assert list_data_files(store.path(TICKETS)) == files_before
    assert_matches_sql(store.read(TICKETS), tangled_data, LOADED_SQL)
    datasets = dashboard.build_kpi_datasets(store.read(TICKETS), NOW)
    assert len(datasets) == 10
    for name, expected_df in datasets.items():
        assert_same_rows(
            collect_tuples(store.read(Table(name, expected_df.schema))),
            collect_tuples(expected_df),
        )

    write_lines(tangled_folder / "later.jsonl", [make_json_line()])
    flow.run_pipeline(tangled_folder, store, catalog, NOW)
    counts = collect_tuples(flow.service_summary(catalog.enriched()), "tickets")
    assert sum(ticket_count for (ticket_count,) in counts) == report.rows_loaded + 1


def test_pipeline_fails_on_row_count_mismatch_between_view_and_load(
    store, folder, catalog, monkeypatch
):
    write_lines(folder / "a.jsonl", [make_json_line()])
    # Disable market partition discovery so that the view is empty.
    monkeypatch.setattr(TicketCatalog, "refresh", lambda catalog: None)
    with pytest.raises(RowCountMismatchError):
        flow.run_pipeline(folder, store, catalog, NOW)
    assert not store.folder.exists("kpi_market_volume")


def test_pipeline_reloads_when_table_has_changed(spark, store, folder, catalog):
    write_lines(folder / "a.jsonl", [make_json_line()])
    flow.run_pipeline(folder, store, catalog, NOW)
    store.overwrite_partitions(TICKETS, create_df(spark, [make_ticket()] * 2))
    flow.run_pipeline(folder, store, catalog, NOW)
    assert catalog.enriched().count() == 1


def test_strict_pipeline_reports_invalid_line_and_publishes_only_after_valid_rerun(
    store, folder, catalog
):
    def get_published_counts():
        from_clause = "FROM kpi_market_volume SEMI JOIN tickets_enriched USING (market)"
        return sorted(
            collect_tuples(catalog.sql(f"SELECT market, tickets {from_clause}"))
        )

    store.overwrite(
        TICKETS, create_df(store.spark, [make_ticket(), make_ticket(market="US")])
    )
    flow.publish_kpis(store, catalog, NOW)
    files_before = list_data_files(store.folder.location)
    write_lines(
        folder / "a.jsonl",
        [
            make_json_line(),
            make_json_line(),
            make_json_line(market="FR"),
            make_json_line(model_year=None),
        ],
    )
    with pytest.raises(load.UnreadableInputError, match="a.jsonl:4: bad_model_year"):
        flow.run_pipeline(folder, store, catalog, NOW, strict=True)
    assert list_data_files(store.folder.location) == files_before
    assert get_published_counts() == [("DE", 1), ("US", 1)]
    write_lines(
        folder / "a.jsonl",
        [make_json_line(), make_json_line(), make_json_line(market="FR")],
    )
    flow.run_pipeline(folder, store, catalog, NOW, strict=True)
    assert get_published_counts() == [("DE", 2), ("FR", 1), ("US", 1)]


def test_only_four_kpi_datasets_scan_tickets_directly(spark, tangled_data):
    tickets_df = Dataset(spark, tangled_data).tickets
    midday = NOW - timedelta(hours=13)
    datasets = dashboard.build_kpi_datasets(tickets_df, midday)
    assert (
        sum(
            kpi_df.inputFiles() == tickets_df.inputFiles()
            for kpi_df in datasets.values()
        )
        == 4
    )
    assert collect_tuples(datasets["kpi_daily_volume"]) == collect_tuples(
        kpi.daily_volume(tickets_df, midday)
    )
