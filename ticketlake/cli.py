"""CLI with one subcommand per job. Job reports are printed as a single line of JSON."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake import schema
from ticketlake.functions.clock import to_naive_utc
from ticketlake.models import predictors
from ticketlake.models.scorecard import Scorecard
from ticketlake.operators import labels
from ticketlake.operators.sla import standard_targets
from ticketlake.plans import (
    daily_mart,
    dashboard,
    erasure,
    export,
    flow,
    load,
    maintenance,
    publish,
    replay,
    star,
)
from ticketlake.queries.registry import QUERIES
from ticketlake.session import build_session, tidy_run
from ticketlake.sources import landing
from ticketlake.sources.catalog import TicketCatalog
from ticketlake.sources.curated import TICKETS, is_partitioned_by_market, read_tickets
from ticketlake.sources.store import (
    ConcurrentModificationError,
    Store,
    IncompleteCommitError,
)
from ticketlake.streaming import activity, alerts, contacts, current
from ticketlake.streaming.ingest import ingest_landing
from ticketlake.streaming.runner import FILES_PER_BATCH, read_feed

Args = argparse.Namespace

_HANDLED_ERRORS = (
    load.UnreadableInputError,
    maintenance.RowCountMismatchError,
    IncompleteCommitError,
    ConcurrentModificationError,
)

_MODELS = {
    "breach_risk": (predictors.train_breach_risk, predictors.breach_risk),
    "resolution_time": (predictors.train_resolution_time, predictors.resolution_time),
    "urgency": (predictors.train_urgency, predictors.urgency),
}
_FEED_JOBS = {
    "versions": current.keep_versions,
    "current": current.keep_current,
    "open-backlog": current.keep_open_backlog,
    "action-list": current.keep_action_list,
    "hourly-activity": activity.keep_hourly_activity,
    "repeat-contacts": contacts.keep_repeat_contacts,
}
_FEED_JOBS_WITH_TARGETS = {
    "sliding-breaches": activity.keep_sliding_breaches,
    "sla-alerts": alerts.keep_alerts,
}
_LIVE_TABLES = {
    "versions": lambda store: store.read(current.TICKET_VERSIONS),
    "current": current.CURRENT_TICKETS.read,
    "open-backlog": lambda store: store.read(current.OPEN_COUNTS),
    "action-list": current.action_list,
    "hourly-activity": activity.hourly_activity,
    "repeat-contacts": lambda store: store.read(contacts.REPEAT_CONTACTS),
    "sliding-breaches": activity.sliding_breach_rates,
    "sla-alerts": alerts.ALERTS.read,
}


def _parse_datetime(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_ARGUMENTS = {
    "--landing": dict(required=True, help="folder of *.jsonl files"),
    "--store": dict(required=True, help="folder that holds the job's tables"),
    "--table": dict(required=True, help="Parquet table of curated tickets"),
    "--feed": dict(required=True, help="Parquet table of change-feed deliveries"),
    "--raw": dict(required=True, help="Parquet table of raw tickets"),
    "--field-values": dict(required=True, help="Parquet table of allowed values"),
    "--data": dict(required=True, help="folder of <table>.parquet"),
    "--targets": dict(help="Parquet table of SLA targets (default: the standard ones)"),
    "--output": dict(
        help="write the result here as Parquet instead of showing its first rows"
    ),
    "--database": dict(
        default="support", help="catalog database (default: %(default)s)"
    ),
    "--now": dict(
        type=_parse_datetime,
        help="reporting time in ISO-8601; UTC unless it has an offset",
    ),
    "--cutoff": dict(
        type=_parse_datetime, help="learn only from before this time (default: now)"
    ),
    "--every": dict(
        type=_parse_seconds, help="keep running, with a batch every so many seconds"
    ),
    "--files-per-batch": dict(
        type=int, default=FILES_PER_BATCH, help="most files read at once"
    ),
    "--batch-size": dict(type=int, default=export.BATCH_SIZE, help="tickets per file"),
    "--retention-days": dict(
        type=int, help="skip files this old; implies --keep-history"
    ),
    "--keep-history": dict(
        action="store_true", help="keep stored rows that the files lack"
    ),
    "--inactive-days": dict(
        type=int, default=erasure.RETENTION_DAYS, help="retention period"
    ),
    "--overlap-hours": dict(
        type=_parse_hours, default=daily_mart.OVERLAP, help="feed to read again"
    ),
    "--load-name": dict(
        required=True, help="a load that repeats this name adds nothing"
    ),
    "--keep": dict(
        type=int, default=3, help="how many of the latest revisions to leave out"
    ),
    "--target-mb": dict(type=int, default=128, help="file size to aim for"),
    "--strict": dict(
        action="store_true", help="fail, writing nothing, if a line is unreadable"
    ),
    "--repair-labels": dict(
        action="store_true", help="first put misspelt labels right"
    ),
    "statement": dict(
        help="a query on tickets_raw, tickets, tickets_enriched or kpi_*"
    ),
    "model": dict(choices=_MODELS),
    "job": dict(choices=_LIVE_TABLES),
    "name": dict(choices=QUERIES, metavar="NAME", help="one of: %(choices)s"),
}
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Args], object], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="ticketlake", description="Support-ticket analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ticketlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with tidy_run(spark):
            report = args.run(spark, args)
    except _HANDLED_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if report is not None:
        print(json.dumps(asdict(report), ensure_ascii=False))


def _command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("export", "--table", "--landing", "--batch-size")
def _export(spark: SparkSession, args: Args) -> export.ExportReport:
    """Write tickets to a landing folder as JSON Lines files."""
    return export.export_tickets(
        read_tickets(spark, args.table), args.landing, args.batch_size
    )


@_command(
    "curate",
    "--landing",
    "--store",
    "--strict",
    "--keep-history",
    "--retention-days",
    "--now",
)
def _curate(spark: SparkSession, args: Args) -> load.LoadReport:
    """Load a landing folder into the curated table."""
    retention_days = args.retention_days
    cutoff = (
        None
        if retention_days is None
        else landing.expiry_cutoff(args.now, retention_days)
    )
    lines = landing.read_lines(spark, args.landing, cutoff)
    keep_history = args.keep_history or cutoff is not None
    return load.curate(lines, Store(spark, args.store), args.strict, keep_history)


@_command("replay", "--store", "--output")
def _replay(spark: SparkSession, args: Args) -> None:
    """Reprocess quarantined records whose market or model year can be inferred."""
    _write_or_show(replay.replay_quarantine(Store(spark, args.store)), args.output)


@_command("curate-whole-files", "--landing", "--store")
def _curate_whole_files(spark: SparkSession, args: Args) -> None:
    """Load only the landing files that contain no malformed records."""
    lines = landing.read_lines(spark, args.landing)
    load.curate_whole_files(lines, Store(spark, args.store)).groupBy(
        "admitted"
    ).count().show()


@_command("replace-markets", "--raw", "--store")
def _replace_markets(spark: SparkSession, args: Args) -> load.LoadReport:
    """Overwrite the market partitions present in a raw export."""
    return load.replace_markets(
        _read(spark, args.raw, schema.RAW_SCHEMA), Store(spark, args.store)
    )


@_command("import-table", "--table", "--store")
def _import_table(spark: SparkSession, args: Args) -> load.LoadReport:
    """Import a curated table written by another tool."""
    return load.import_table(args.table, Store(spark, args.store))


@_command("register", "--landing", "--store", "--database", "--now")
def _register(spark: SparkSession, args: Args) -> None:
    """Register the raw table, the curated table and the enriched view."""
    _create_catalog(spark, args).market_counts().show(100, truncate=False)


@_command("sql", "statement", "--landing", "--store", "--database", "--now", "--output")
def _sql(spark: SparkSession, args: Args) -> None:
    """Register the tables, the view and the stored KPI datasets, and run a SQL query on them."""
    _write_or_show(_create_catalog(spark, args).sql(args.statement), args.output)


@_command("dashboard", "--table", "--store", "--now")
def _dashboard(spark: SparkSession, args: Args) -> None:
    """Refresh the dashboard datasets."""
    dashboard.refresh(
        read_tickets(spark, args.table), Store(spark, args.store), args.now
    )


@_command("publish-kpis", "--store", "--database", "--now")
def _publish_kpis(spark: SparkSession, args: Args) -> None:
    """Write the ten KPI datasets and register them alongside the enriched view."""
    flow.publish_kpis(
        Store(spark, args.store), TicketCatalog(spark, args.database), args.now
    )


@_command("star-schema", "--table", "--store", "--load-name")
def _star_schema(spark: SparkSession, args: Args) -> None:
    """Load tickets into the fact table and its dealer, vehicle and issue dimensions."""
    star.load_star_schema(
        read_tickets(spark, args.table), Store(spark, args.store), args.load_name
    )


@_command("run", "--landing", "--store", "--database", "--now", "--strict")
def _run(spark: SparkSession, args: Args) -> load.LoadReport:
    """Run the full pipeline from landing files to KPI datasets."""
    store = Store(spark, args.store)
    catalog = TicketCatalog(spark, args.database)
    return flow.run_pipeline(args.landing, store, catalog, args.now, args.strict)


@_command("upsert", "--feed", "--store")
def _upsert(spark: SparkSession, args: Args) -> maintenance.UpsertReport:
    """Merge a change feed into the curated table."""
    return maintenance.upsert(
        _read(spark, args.feed, schema.DELIVERY_SCHEMA), Store(spark, args.store)
    )


@_command("deduplicate", "--store")
def _deduplicate(spark: SparkSession, args: Args) -> None:
    """Deduplicate the curated table, keeping the latest row for each ticket."""
    store = Store(spark, args.store)
    store.finish_change()
    maintenance.deduplicate(store.read(TICKETS), store)


@_command("erase", "--store", "--inactive-days", "--now")
def _erase(spark: SparkSession, args: Args) -> erasure.ErasureReport:
    """Erase the customer and vehicle IDs of inactive customers from the curated table."""
    return erasure.erase_inactive_customer_ids(
        Store(spark, args.store), args.now, args.inactive_days
    )


@_command("expired-revisions", "--store", "--keep")
def _expired_revisions(spark: SparkSession, args: Args) -> None:
    """List the expired revision folders that can be deleted, one per line."""
    for folder in Store(spark, args.store).expired_revisions(args.keep):
        print(folder)


@_command("compact", "--store", "--target-mb")
def _compact(spark: SparkSession, args: Args) -> maintenance.CompactionReport:
    """Compact the curated table's small files."""
    return maintenance.compact(Store(spark, args.store), args.target_mb * 1024 * 1024)


@_command("validate", "--table", "--field-values", "--store", "--repair-labels")
def _validate(spark: SparkSession, args: Args) -> None:
    """Publish valid tickets and quarantine invalid ones."""
    allowed_values = _read(spark, args.field_values, schema.FIELD_VALUE_SCHEMA)
    tickets = read_tickets(spark, args.table)
    if args.repair_labels:
        tickets = labels.repair_labels(tickets, allowed_values)
    rebalance = not is_partitioned_by_market(spark, args.table)
    publish.publish_validated(
        tickets, allowed_values, Store(spark, args.store), rebalance
    )


@_command("status-history", "--feed", "--store")
def _status_history(spark: SparkSession, args: Args) -> None:
    """Rebuild each ticket's status, severity and dealer history."""
    feed = _read(spark, args.feed, schema.DELIVERY_SCHEMA)
    publish.publish_status_history(feed, Store(spark, args.store))


@_command("daily-mart", "--feed", "--store", "--overlap-hours")
def _daily_mart(spark: SparkSession, args: Args) -> None:
    """Incrementally refresh the daily KPI table from the change feed."""
    feed = _read(spark, args.feed, schema.DELIVERY_SCHEMA)
    daily_mart.refresh(feed, Store(spark, args.store), overlap=args.overlap_hours)


@_command("ingest", "--landing", "--store", "--every", "--files-per-batch")
def _ingest(spark: SparkSession, args: Args) -> None:
    """Append each new landing file to the curated table exactly once."""
    ingest_landing(
        args.landing, Store(spark, args.store), args.every, args.files_per_batch
    )


@_command(
    "follow", "job", "--feed", "--store", "--targets", "--every", "--files-per-batch"
)
def _follow(spark: SparkSession, args: Args) -> None:
    """Run a streaming job that updates a live table from the change feed."""
    feed = read_feed(spark, args.feed, args.files_per_batch)
    store = Store(spark, args.store)
    if args.job in _FEED_JOBS:
        _FEED_JOBS[args.job](feed, store, every=args.every)
    else:
        _FEED_JOBS_WITH_TARGETS[args.job](
            feed, _load_sla_targets(spark, args), store, every=args.every
        )


@_command("live-table", "job", "--store", "--output")
def _live_table(spark: SparkSession, args: Args) -> None:
    """Read a live table maintained by the follow command."""
    _write_or_show(_LIVE_TABLES[args.job](Store(spark, args.store)), args.output)


@_command("train", "model", "--table", "--store", "--cutoff")
def _train(spark: SparkSession, args: Args) -> None:
    """Train and save a model."""
    train, _ = _MODELS[args.model]
    model = train(read_tickets(spark, args.table), to_naive_utc(args.cutoff))
    model.save(Store(spark, args.store), args.model)


@_command("score", "model", "--table", "--store", "--output")
def _score(spark: SparkSession, args: Args) -> None:
    """Score tickets with a saved model."""
    _, score = _MODELS[args.model]
    model = Scorecard.load(Store(spark, args.store), args.model)
    _write_or_show(score(model, read_tickets(spark, args.table)), args.output)


@_command("query", "name", "--data", "--now", "--output")
def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query over a dataset folder."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"now": to_naive_utc(args.now)}
        if "now" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, args.data, **query_kwargs), args.output)


def _create_catalog(spark: SparkSession, args: Args) -> TicketCatalog:
    catalog = TicketCatalog(spark, args.database)
    flow.register(Store(spark, args.store), catalog, args.landing, args.now)
    return catalog


def _load_sla_targets(spark: SparkSession, args: Args) -> DataFrame:
    if args.targets:
        return _read(spark, args.targets, schema.SLA_TARGET_SCHEMA)
    return standard_targets(spark)


def _read(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    return spark.read.schema(table_schema).parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=40)
