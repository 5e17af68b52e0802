"""Integration tests that invoke the CLI commands as a scheduler would."""

import json
import uuid
from datetime import date
from types import SimpleNamespace

import pytest

from tests.support import list_data_files, to_local_path, collect_tuples, write_lines
from ticketlake import session
from ticketlake.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data(sample_data):
    return sample_data / "sf0.001"


def test_export_to_dashboard_end_to_end(spark, run, data, tmp_path):
    landing_args = ["--landing", tmp_path / "raw"]
    store_args = ["--store", tmp_path / "lake"]
    database_args = ["--database", f"test_{uuid.uuid4().hex}"]
    source_args = ["--table", data / "tickets.parquet"]
    export_report = json.loads(
        run("export", *source_args, *landing_args, "--batch-size", 300)
    )
    load_report = json.loads(
        run("curate", *landing_args, *store_args, "--strict", "--retention-days", 30)
    )
    assert load_report["files_read"] == export_report["files"] == 4
    assert (
        load_report["rows_loaded"]
        == sum(load_report["rows_per_market"].values())
        == export_report["tickets"]
    )
    assert (
        json.loads(
            run(
                "run", *landing_args, *store_args, *database_args, "--now", "2026-04-01"
            )
        )
        == load_report
    )
    assert "enriched" in run("register", *landing_args, *store_args, *database_args)
    count_sql = "SELECT count(*) AS n FROM tickets_enriched"
    assert f"|{export_report['tickets']}|" in run(
        "sql", count_sql, *landing_args, *store_args, *database_args
    )
    run("publish-kpis", *store_args, *database_args, "--now", "2026-04-01")
    total_sql = "SELECT sum(tickets) AS n FROM kpi_market_volume"
    other_database_args = ["--database", f"test_{uuid.uuid4().hex}"]
    assert f"|{export_report['tickets']}|" in run(
        "sql", total_sql, *landing_args, *store_args, *other_database_args
    )
    assert "recovered" in run("replay", *store_args)
    assert "true" in run("curate-whole-files", *landing_args, *store_args)

    table_args = ["--table", tmp_path / "lake/tickets"]
    run(
        "dashboard",
        *table_args,
        "--store",
        tmp_path / "board",
        "--now",
        "2026-04-01T02:00:00+02:00",
    )
    assert (
        spark.read.parquet(str(tmp_path / "board/snapshot")).count()
        == export_report["tickets"]
    )
    field_values_args = ["--field-values", data / "field_values.parquet"]
    run("validate", *table_args, *store_args, *field_values_args, "--repair-labels")
    assert list_data_files(tmp_path / "lake/published")
    import_report = json.loads(
        run("import-table", *table_args, "--store", tmp_path / "copy")
    )
    assert import_report["rows_per_market"] == load_report["rows_per_market"]


def test_incremental_load_and_maintenance_commands(spark, run, data, tmp_path):
    store_args = ["--store", tmp_path / "lake"]
    feed_args = ["--feed", data / "ticket_updates.parquet"]
    raw_args = ["--raw", data / "tickets_raw.parquet"]
    assert json.loads(run("replace-markets", *raw_args, *store_args))["rows_per_market"]
    assert json.loads(run("upsert", *feed_args, *store_args))["inserted"] > 0
    run("deduplicate", *store_args)
    assert set(json.loads(run("compact", *store_args))["files_after"].values()) == {1}
    assert json.loads(run("erase", *store_args, "--now", "2026-04-01"))["rows_erased"]
    assert run("expired-revisions", *store_args, "--keep", 1).count("/_changes/") >= 1
    run(
        "star-schema",
        "--table",
        data / "tickets.parquet",
        *store_args,
        "--load-name",
        "all",
    )
    run("daily-mart", *feed_args, *store_args, "--overlap-hours", 2)
    run("ingest", "--landing", tmp_path / "nothing yet", *store_args)
    run("follow", "open-backlog", *feed_args, *store_args)
    run("follow", "sla-alerts", *feed_args, *store_args)
    run(
        "follow",
        "sliding-breaches",
        *feed_args,
        *store_args,
        "--targets",
        data / "sla_targets.parquet",
    )
    run("status-history", *feed_args, *store_args)
    for table in (
        "daily_kpis",
        "open_backlog",
        "sla_alerts",
        "status_history",
        "fact_tickets",
    ):
        assert list_data_files(tmp_path / "lake" / table)
    assert "due_at" in run("live-table", "sla-alerts", *store_args)
    assert "P3" in run("live-table", "sliding-breaches", *store_args)


def test_train_score_and_query_commands(spark, run, data, tmp_path):
    model_args = [
        "urgency",
        "--table",
        data / "tickets.parquet",
        "--store",
        tmp_path / "models",
    ]
    run("train", *model_args, "--cutoff", "2026-03-01")
    assert "urgent_probability" in run("score", *model_args)
    output_path = str(tmp_path / "out")
    run(
        "query",
        "kpi_daily_volume",
        "--data",
        data,
        "--now",
        "2026-04-29",
        "--output",
        output_path,
    )
    assert min(collect_tuples(spark.read.parquet(output_path), "ticket_date")) == (
        date(2026, 3, 30),
    )


@pytest.mark.parametrize("command", ["curate", "run"])
def test_rejected_load_exits_with_error_message(run, tmp_path, capsys, command):
    write_lines(tmp_path / "raw/a.jsonl", ["deliberately broken for the test"])
    with pytest.raises(SystemExit, match="1"):
        run(
            command,
            "--landing",
            tmp_path / "raw",
            "--store",
            tmp_path / "lake",
            "--strict",
        )
    assert "nothing was written" in capsys.readouterr().err


def test_materialise_writes_to_checkpoint_dir(spark):
    (output_file,) = session.materialise(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get(session.CHECKPOINT_DIR_KEY) in output_file


def test_run_cleans_up_only_its_own_intermediate_files(spark):
    (existing_file,) = session.materialise(spark.range(0, 1, 1, 1)).inputFiles()
    with session.tidy_run(spark):
        (run_file,) = session.materialise(spark.range(0, 1, 1, 1)).inputFiles()
        assert to_local_path(run_file).exists()
    assert (
        to_local_path(existing_file).exists() and not to_local_path(run_file).exists()
    )


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(cluster_session)
