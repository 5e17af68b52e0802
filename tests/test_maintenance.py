"""Tests for jobs that modify stored tables: reporting, rewrite scope and crash recovery."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    make_delivery,
    create_df,
    to_local_path,
    collect_dicts,
    collect_tuples,
    stopping_at_move,
    make_ticket,
    write_table,
)
from ticketlake import schema
from ticketlake.plans import daily_mart, dashboard, erasure, maintenance, publish, star
from ticketlake.queries.change_feed import INCREMENTAL_DAILY_MART_SQL
from ticketlake.queries.data_quality import DEDUPLICATE_TICKETS_SQL, UPSERT_TICKETS_SQL
from ticketlake.sources.curated import TICKETS
from ticketlake.sources.dataset import Dataset


@pytest.fixture
def data(spark, tangled_data):
    return Dataset(spark, tangled_data)


def feed(spark, *deliveries):
    return create_df(spark, deliveries, schema.DELIVERY_SCHEMA)


def write_small_files(store, market, files, rows_each=3):
    """Write a market partition as many small files to simulate daily loads."""
    file_schema = schema.build_ticket_schema(*schema.CURATED_FIELDS[:-1])
    partition_dir = to_local_path(store.path(TICKETS)) / f"market={market}"
    for file_index in range(files):
        tickets = [
            make_ticket(ticket_id=f"{file_index}-{n // 2}") for n in range(rows_each)
        ]
        write_table(partition_dir / f"{file_index}.parquet", tickets, file_schema)


def test_upsert_moves_tickets_between_partitions_and_reports_counts(spark, store):
    existing_tickets = [
        make_ticket(ticket_id="moves", market="FR"),
        make_ticket(ticket_id="moves", market="IT", updated_at=None),
        make_ticket(
            ticket_id="newer here", market="US", updated_at="2026-03-20 00:00:00"
        ),
        make_ticket(ticket_id=None, market="IT"),
    ]
    store.overwrite(TICKETS, create_df(spark, existing_tickets))
    untouched_files = list_data_files(f"{store.path(TICKETS)}/market=US")
    changes_df = feed(
        spark,
        make_delivery(1, ticket_id="moves", updated_at="2026-03-11 00:00:00"),
        make_delivery(2, ticket_id="newer here", updated_at="2026-03-20 00:00:00"),
        make_delivery(3, ticket_id="new"),
        make_delivery(
            4, ticket_id="new", market=None, updated_at="2026-03-30 00:00:00"
        ),
    )
    assert maintenance.upsert(changes_df, store) == maintenance.UpsertReport(1, 1, 1, 1)
    expected = [("moves", "DE"), ("new", "DE"), ("newer here", "US"), (None, "IT")]
    assert_same_rows(
        collect_tuples(store.read(TICKETS), "ticket_id", "market"), expected
    )
    assert list_data_files(f"{store.path(TICKETS)}/market=US") == untouched_files
    rejected_df = store.read(maintenance.REJECTED_DELIVERIES)
    assert collect_tuples(rejected_df, "delivery_id", "reason") == [(4, "no_market")]

    files_before = list_data_files(store.path(TICKETS))
    assert maintenance.upsert(changes_df, store) == maintenance.UpsertReport(0, 0, 3, 1)
    assert list_data_files(store.path(TICKETS)) == files_before


def test_upsert_rewrites_only_files_containing_updated_tickets(spark, store):
    write_small_files(store, "DE", files=3)
    files_before = list_data_files(store.path(TICKETS))
    newer_update = make_delivery(1, ticket_id="1-0", updated_at=NOW)
    tied_update = make_delivery(2, ticket_id="2-0")
    changes_df = feed(spark, newer_update, tied_update)
    assert maintenance.upsert(changes_df, store) == maintenance.UpsertReport(0, 1, 1, 0)
    untouched_files = (
        files_before.items() & list_data_files(store.path(TICKETS)).items()
    )
    assert {path.name for path, _ in untouched_files} == {"0.parquet", "2.parquet"}
    assert store.read(TICKETS).count() == 8


def test_upsert_creates_missing_table(spark, store):
    assert maintenance.upsert(feed(spark, make_delivery(1)), store).inserted == 1
    assert collect_tuples(store.read(TICKETS)) == collect_tuples(
        create_df(spark, [make_ticket()])
    )


@pytest.mark.parametrize("move", [1, 4, 9])
def test_upsert_recovers_after_crash(store, data, monkeypatch, move):
    store.overwrite(TICKETS, data.tickets)
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, move):
        maintenance.upsert(data.ticket_updates, store)
    maintenance.upsert(data.ticket_updates, store)
    assert_matches_sql(store.read(TICKETS), data.folder, UPSERT_TICKETS_SQL)


def test_in_place_deduplication_is_idempotent(store, data):
    store.overwrite(TICKETS, data.tickets)
    for _ in range(2):
        maintenance.deduplicate(store.read(TICKETS), store)
        assert_matches_sql(store.read(TICKETS), data.folder, DEDUPLICATE_TICKETS_SQL)


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_compaction_preserves_all_rows_after_crash(store, monkeypatch, move):
    for market, num_files in {"DE": 6, "de": 2, "US": 1}.items():
        write_small_files(store, market, num_files)
    rows_before = collect_tuples(store.read(TICKETS))
    untouched_files = list_data_files(f"{store.path(TICKETS)}/market=US")
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, move):
        maintenance.compact(store)
    assert maintenance.compact(store).files_after == {"DE": 1, "de": 1, "US": 1}
    assert_same_rows(collect_tuples(store.read(TICKETS)), rows_before)
    assert list_data_files(f"{store.path(TICKETS)}/market=US") == untouched_files


def test_compaction_uses_separate_task_per_market(store):
    for market in ("DE", "FR", "US"):
        write_small_files(store, market, files=2)
    maintenance.compact(store)
    task_ids = {
        path.name.split("-")[1] for path in list_data_files(store.path(TICKETS))
    }
    assert len(task_ids) == 3


def test_compaction_commits_markets_in_batches(store):
    markets = [f"M{n}" for n in range(5)]
    for market in markets:
        write_small_files(store, market, files=3)
    rows_before = collect_tuples(store.read(TICKETS))
    assert maintenance.compact(
        store, markets_per_change=2
    ).files_after == dict.fromkeys(markets, 1)
    assert store.progress()["revision"] == 3
    assert_same_rows(collect_tuples(store.read(TICKETS)), rows_before)


def test_compaction_bases_file_count_on_compacted_size(store):
    write_small_files(store, "DE", 40, rows_each=200)
    target_bytes = 30_000
    report = maintenance.compact(store, target_bytes)
    file_sizes = [path.stat().st_size for path in list_data_files(store.path(TICKETS))]
    assert report == maintenance.CompactionReport({"DE": 40}, {"DE": len(file_sizes)})
    assert 1 < len(file_sizes) <= math.ceil(2 * sum(file_sizes) / target_bytes)
    assert store.read(TICKETS).count() == 8000


def test_compaction_keeps_original_files_on_row_count_mismatch(store, monkeypatch):
    write_small_files(store, "DE", 3)
    files_before = list_data_files(store.path(TICKETS))
    original_writer = type(TICKETS).writer

    def lossy_writer(table, df, *options):
        return original_writer(table, df.limit(2), *options)

    monkeypatch.setattr(type(TICKETS), "writer", lossy_writer)
    with pytest.raises(maintenance.RowCountMismatchError):
        maintenance.compact(store)
    assert list_data_files(store.path(TICKETS)) == files_before


def test_republishing_overwrites_published_and_quarantine_tables(spark, store, data):
    publish.publish_validated(data.tickets, data.field_values, store)
    assert publish.validation_results(store).count() == data.tickets.count()
    invalid_df = create_df(
        spark, [make_ticket(severity="P9", status="Closed", dealer_id=None)]
    )
    publish.publish_validated(invalid_df, data.field_values, store)
    assert collect_tuples(store.read(publish.PUBLISHED)) == []
    assert collect_tuples(store.read(publish.QUARANTINED)) == [
        (*collect_tuples(invalid_df)[0], "missing,domain,state")
    ]


def test_dashboard_refresh_is_atomic(spark, store, data, monkeypatch):
    dashboard.refresh(data.tickets, store, NOW)
    metrics_before = collect_tuples(dashboard.read_metrics(store))
    critical_df = create_df(spark, [make_ticket(severity="P1")])
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, 1):
        dashboard.refresh(critical_df, store, NOW)
    assert_same_rows(collect_tuples(dashboard.read_metrics(store)), metrics_before)
    dashboard.refresh(critical_df, store, NOW)
    assert collect_tuples(store.read(dashboard.SNAPSHOT), "days_open") == [(21,)]
    assert len(collect_tuples(dashboard.read_metrics(store))) == 9
    assert collect_tuples(
        spark.read.parquet(store.folder.path("p1_open")), "ticket_id"
    ) == [("t1",)]


def test_daily_mart_rewrites_only_changed_date_partitions(spark, store):
    first_batch = [
        make_delivery(1, ticket_id="stays", created_at="2026-03-01 10:00:00"),
        make_delivery(2, ticket_id="moves", created_at="2026-03-02 10:00:00"),
    ]
    second_batch = [
        make_delivery(
            3,
            ticket_id="stays",
            created_at="2026-03-01 10:00:00",
            updated_at=NOW,
            severity="P1",
        ),
        make_delivery(
            4, ticket_id="moves", created_at=None, updated_at=NOW, status="Closed"
        ),
        make_delivery(
            5,
            NOW,
            ticket_id="stays",
            updated_at="2026-03-01 10:00:00",
            market="outdated",
        ),
    ]
    daily_mart.refresh(feed(spark, *first_batch), store)
    untouched_files = list_data_files(
        f"{store.path(daily_mart.DAILY_KPIS)}/ticket_date=2026-03-01"
    )
    for _ in range(2):
        daily_mart.refresh(feed(spark, *second_batch), store)
    actual = collect_tuples(store.read(daily_mart.DAILY_KPIS))
    assert_same_rows(actual, [(date(2026, 3, 1), "DE", 1, 1, 0), (None, "DE", 1, 0, 0)])
    assert (
        list_data_files(f"{store.path(daily_mart.DAILY_KPIS)}/ticket_date=2026-03-01")
        == untouched_files
    )


def test_daily_mart_does_not_double_count_after_crashes(store, data, monkeypatch):
    for days_ago, move in [(40, 1), (20, 5)]:
        with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, move):
            daily_mart.refresh(
                data.ticket_updates, store, NOW - timedelta(days=days_ago)
            )
    daily_mart.refresh(data.ticket_updates, store)
    assert_matches_sql(
        store.read(daily_mart.DAILY_KPIS), data.folder, INCREMENTAL_DAILY_MART_SQL
    )


def test_daily_mart_counts_late_delivery_behind_watermark(spark, store):
    first_delivery = make_delivery(1, NOW)
    late_delivery = make_delivery(2, NOW - timedelta(seconds=5), ticket_id="t2")
    daily_mart.refresh(feed(spark, first_delivery), store)
    daily_mart.refresh(feed(spark, first_delivery, late_delivery), store)
    assert collect_tuples(store.read(daily_mart.DAILY_KPIS), "tickets") == [(2,)]


@pytest.mark.parametrize("move", [1, 2])
def test_erasure_removes_ids_from_all_data_files_after_crash(
    spark, store, monkeypatch, move
):
    retention_cutoff = NOW - timedelta(days=30)

    def make_old_ticket(customer_id, **overrides):
        fields = {
            "created_at": retention_cutoff,
            "updated_at": None,
            "status": "Closed",
        } | overrides
        return make_ticket(
            customer_id=customer_id, vin_last6=f"vin of {customer_id}", **fields
        )

    retained = [
        make_old_ticket("back"),
        make_old_ticket(
            "back",
            market="US",
            resolved_at=retention_cutoff + timedelta(microseconds=1),
        ),
    ]
    retained += [
        make_old_ticket("waiting", status="Escalated"),
        make_old_ticket(None, status="Open"),
    ]
    expired = [
        make_old_ticket("gone"),
        make_old_ticket("gone", market="", status=None),
        make_old_ticket(None),
    ]
    store.overwrite(TICKETS, create_df(spark, retained + expired))
    untouched_files = list_data_files(f"{store.path(TICKETS)}/market=US")
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, move):
        erasure.erase_inactive_customer_ids(store, NOW)
    erasure.erase_inactive_customer_ids(store, NOW)

    erased = [row | {"customer_id": None, "vin_last6": None} for row in expired]
    assert_same_rows(
        collect_tuples(store.read(TICKETS)),
        collect_tuples(create_df(spark, retained + erased)),
    )
    for path in list_data_files(store.folder.location):
        assert "gone" not in str(pq.ParquetFile(path).read().to_pylist())
    assert list_data_files(f"{store.path(TICKETS)}/market=US") == untouched_files
    assert erasure.erase_inactive_customer_ids(store, NOW).rows_erased == {}


def test_erasure_reports_backups_from_earlier_jobs(spark, store):
    store.overwrite(TICKETS, create_df(spark, [make_ticket(status="Closed")] * 2))
    maintenance.deduplicate(store.read(TICKETS), store)
    report = erasure.erase_inactive_customer_ids(store, NOW, retention_days=1)
    assert report.rows_erased == {"DE": 1}
    assert spark.read.parquet(*report.older_copies).count() == 2


def test_star_schema_retry_preserves_surrogate_keys_without_duplicates(
    spark, store, data, monkeypatch
):
    def get_surrogate_keys(key_col):
        return {
            tuple(row[:-1]): row[-1]
            for row in collect_tuples(store.read(star.DIMENSIONS[key_col]))
        }

    tickets = collect_dicts(data.tickets)
    star.load_star_schema(create_df(spark, tickets[:100]), store, "first")
    keys_before = {key_col: get_surrogate_keys(key_col) for key_col in star.DIMENSIONS}
    with pytest.raises(SimulatedCrash), stopping_at_move(monkeypatch, 4):
        star.load_star_schema(create_df(spark, tickets[100:]), store, "second")
    star.load_star_schema(create_df(spark, tickets[100:]), store, "second")

    for key_col, previous_keys in keys_before.items():
        current_keys = get_surrogate_keys(key_col)
        assert (
            len(set(current_keys.values()))
            == store.read(star.DIMENSIONS[key_col]).count()
        )
        assert previous_keys.items() < current_keys.items()
        assert min(
            current_keys[member] for member in current_keys.keys() - previous_keys
        ) > max(previous_keys.values())
    joined_df = star.join_dimensions(store).drop(*star.DIMENSIONS)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(data.tickets, *joined_df.columns)
    )
