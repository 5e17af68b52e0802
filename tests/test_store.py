"""Check that staged changes commit atomically, regardless of where a crash occurs."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    list_data_files,
    to_local_path,
    collect_tuples,
    stopping_at_move,
)
from ticketlake.operators.incremental import PerTicketTable, apply_count_deltas
from ticketlake.schema import LONG, TEXT, columns
from ticketlake.sources.files import Folder
from ticketlake.sources.literal import create_literal_df
from ticketlake.sources.store import (
    ConcurrentModificationError,
    Store,
    Table,
    IncompleteCommitError,
)

COUNTS = Table("counts", columns(n=LONG, part=TEXT), partition="part")
NOTES = Table("notes", columns(note=TEXT))
ROWS_BEFORE = {(1, "a"), (2, "b/c"), (3, None), (4, "kept")}
ROWS_AFTER = {(5, "a"), (6, "new"), (4, "kept")}


def seed_store(store):
    store.overwrite(COUNTS, create_literal_df(store.spark, ROWS_BEFORE, COUNTS.schema))


def rewrite_partitions(store):
    with store.change() as change:
        replacement_df = create_literal_df(
            store.spark, [(5, "a"), (6, "new")], COUNTS.schema
        )
        change.replace_partitions(COUNTS, replacement_df, covering=["a", "b/c", None])
        change.append(
            NOTES, create_literal_df(store.spark, [("rewritten",)], NOTES.schema)
        )
        change.progress["done"] = True


def test_commit_is_atomic_after_crash_at_any_move(spark, tmp_path, monkeypatch):
    for crash_at_move in range(1, 20):
        store = Store(spark, tmp_path / str(crash_at_move))
        seed_store(store)
        try:
            with stopping_at_move(monkeypatch, crash_at_move):
                rewrite_partitions(store)
            break
        except SimulatedCrash:
            pass
        if crash_at_move > 1:
            with pytest.raises(IncompleteCommitError):
                store.read(COUNTS)
        is_committed = store.progress().get("done", False)
        assert is_committed == (crash_at_move > 1)
        assert sorted(collect_tuples(store.read(COUNTS))) == sorted(
            ROWS_AFTER if is_committed else ROWS_BEFORE
        )
        assert collect_tuples(store.read(NOTES)) == [("rewritten",)] * is_committed
    assert 5 < crash_at_move < 19


@pytest.mark.parametrize("direction", ["out", "in"])
def test_swap_recovers_from_partially_copied_folder(
    spark, store, monkeypatch, direction
):
    original_move = Folder.move

    def simulate_non_atomic_move(folder, source, target):
        if COUNTS.name != (source if direction == "out" else target):
            return original_move(folder, source, target)
        source = to_local_path(folder.path(source))
        target = to_local_path(folder.path(target))
        shutil.copytree(source / "part=a", target / "part=a")
        (source / "part=kept").rename(target / "part=kept")
        raise SimulatedCrash

    seed_store(store)
    with monkeypatch.context() as patch, pytest.raises(
        SimulatedCrash
    ), store.change() as change:
        patch.setattr(Folder, "move", simulate_non_atomic_move)
        change.replace(COUNTS, create_literal_df(spark, ROWS_AFTER, COUNTS.schema))
    store.finish_change()
    assert sorted(collect_tuples(store.read(COUNTS))) == sorted(ROWS_AFTER)


def test_concurrent_modification_is_rejected(store):
    seed_store(store)
    with pytest.raises(ConcurrentModificationError), store.change() as change:
        change.replace(COUNTS, store.read(COUNTS).limit(1))
        rewrite_partitions(store)
    assert set(collect_tuples(store.read(COUNTS))) == ROWS_AFTER


def test_exception_discards_staged_changes(store):
    seed_store(store)
    with pytest.raises(SimulatedCrash), store.change() as change:
        change.replace(COUNTS, store.read(COUNTS).limit(0))
        raise SimulatedCrash
    assert set(collect_tuples(store.read(COUNTS))) == ROWS_BEFORE


def test_replaced_files_are_retained(store):
    seed_store(store)
    original_names = {path.name for path in list_data_files(store.folder.location)}
    rewrite_partitions(store)
    assert original_names < {
        path.name for path in list_data_files(store.folder.location)
    }


def test_net_zero_deltas_do_not_rewrite_partition(store):
    seed_store(store)
    files_before = list_data_files(store.path(COUNTS))
    with store.change() as change:
        deltas = [(1, "kept"), (-1, "kept"), (-3, None), (10, "a")]
        apply_count_deltas(
            change, COUNTS, create_literal_df(store.spark, deltas, COUNTS.schema), ["n"]
        )
    assert set(collect_tuples(store.read(COUNTS))) == {
        (11, "a"),
        (2, "b/c"),
        (4, "kept"),
    }
    unchanged_files = files_before.keys() & list_data_files(store.path(COUNTS)).keys()
    assert {path.parent.name for path in unchanged_files} == {"part=kept", "part=b%2Fc"}


def test_only_committed_revisions_beyond_retention_limit_expire(store):
    seed_store(store)
    for _ in range(3):
        rewrite_partitions(store)
    with store.change() as change:
        change.replace(NOTES, store.read(NOTES))
        expired = store.expired_revisions(keep=1)
        assert [to_local_path(folder).name[:8] for folder in expired] == [
            "00000001",
            "00000002",
        ]
        for folder in expired:
            shutil.rmtree(to_local_path(folder))
    assert (
        set(collect_tuples(store.read(COUNTS))) == ROWS_AFTER
        and store.read(NOTES).count() == 3
    )


def test_per_ticket_table_is_plain_parquet_and_sync_reads_only_affected_buckets(store):
    table = PerTicketTable("scores", columns(ticket_id=TEXT, score=LONG))

    def sync_scores(*scores):
        with store.change() as change:
            table.sync(
                change,
                create_literal_df(store.spark, scores, table.schema),
                F.col("score") > 0,
            )

    def read_parquet(*column_names):
        return sorted(
            collect_tuples(
                store.spark.read.parquet(store.folder.path("scores")), *column_names
            )
        )

    sync_scores(("a", 1), ("b", 1), ("c", 1), ("never listed", 0))
    sync_scores(("a", 2), ("b", None))
    assert (
        sorted(collect_tuples(table.read(store)))
        == read_parquet("ticket_id", "score")
        == [("a", 2), ("c", 1)]
    )
    sync_scores(("b", 3), ("c", 0))
    assert (
        sorted(collect_tuples(table.read(store)))
        == read_parquet("ticket_id", "score")
        == [("a", 2), ("b", 3)]
    )

    path_by_ticket = dict(read_parquet("ticket_id", "_metadata.file_path"))
    to_local_path(path_by_ticket["b"]).write_bytes(
        b"deliberately corrupted for the test"
    )
    sync_scores(("a", 4))
    keys_df = create_literal_df(store.spark, [("a",)], "ticket_id string")
    assert collect_tuples(table.read(store, among=keys_df)) == [("a", 4)]
