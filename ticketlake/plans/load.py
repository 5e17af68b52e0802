"""Load raw input into the curated table.

A load overwrites only the market partitions present in its input, so reruns are idempotent.
Lines that cannot be loaded are quarantined, replacing any previously quarantined lines from
files with the same names.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import landing_audit
from ticketlake.schema import (
    BOOLEAN,
    CURATED_SCHEMA,
    INT,
    LONG,
    RAW_SCHEMA,
    TEXT,
    columns,
)
from ticketlake.session import configured, run_concurrently
from ticketlake.sources import landing
from ticketlake.sources.curated import (
    TICKETS,
    conform_to_schema,
    from_raw,
    rejection_reason,
    rows_per_market,
)
from ticketlake.sources.files import percent_decode
from ticketlake.sources.store import (
    HIVE_DEFAULT_PARTITION,
    Store,
    Table,
    file_path,
    partition_filter,
)

REJECTED_LINES = Table(
    "rejected_lines", columns(file_name=TEXT, line_no=INT, reason=TEXT, raw_line=TEXT)
)
REJECTED_ROWS = Table("rejected_rows", columns(*RAW_SCHEMA, reason=TEXT))
REJECTED_IMPORTS = Table("rejected_imports", columns(*CURATED_SCHEMA, reason=TEXT))
FILE_VERDICTS = Table(
    "file_verdicts",
    columns(
        file_name=TEXT,
        line_count=LONG,
        bad_lines=LONG,
        first_bad_line=INT,
        admitted=BOOLEAN,
        rows_written=LONG,
    ),
)
REFUSED_FILES = Table(
    "refused_files", columns(file_name=TEXT, bad_lines=LONG, first_bad_line=INT)
)

_NANOS_AS_LONG_CONF = {"spark.sql.legacy.parquet.nanosAsLong": "true"}
_MAX_REPORTED_LINES = 20


class UnreadableInputError(ValueError):
    """Raised when a strict load finds unreadable lines, before anything is written.

    ``bad_lines`` is their count. ``first`` holds the file, line number and reason of the first few.
    """

    def __init__(self, bad_lines: int, first: list[tuple[str, int, str]]):
        details = "".join(
            f"\n  {file}:{line_no}: {reason}" for file, line_no, reason in first
        )
        super().__init__(
            f"{bad_lines} lines cannot be read; nothing was written{details}"
        )
        self.bad_lines, self.first = bad_lines, first


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. ``skipped`` counts skipped lines or rows by reason."""

    files_read: int = 0
    rows_loaded: int = 0
    rows_per_market: dict[str, int] = field(default_factory=dict)
    skipped: dict[str, int] = field(default_factory=dict)


def curate(
    lines: DataFrame, store: Store, strict: bool = False, keep_history: bool = False
) -> LoadReport:
    """Load lines from ``landing.read_lines`` into the curated table. Empty input writes nothing.

    With ``strict``, any unreadable line fails the load before it writes anything. A line that is
    only missing its market is dropped and counted in either mode. With ``keep_history``, existing
    rows absent from the input are retained, so tickets remain after their source files expire.
    """
    with landing.parsed_once(lines) as parsed:
        report = _summarise(landing_audit.load_report(parsed))
        unreadable_count = sum(
            report.skipped.get(outcome, 0) for outcome in landing.UNREADABLE
        )
        if strict and unreadable_count:
            raise UnreadableInputError(
                unreadable_count, _first_unreadable_lines(parsed)
            )
        if report.files_read and keep_history:
            quarantine(parsed, store)
            _add_to_history(get_loadable_tickets(parsed), store, report.rows_per_market)
        elif report.files_read:
            run_concurrently(
                store.spark,
                lambda: quarantine(parsed, store),
                lambda: store.overwrite_partitions(
                    TICKETS, get_loadable_tickets(parsed)
                ),
            )
    return report


def curate_whole_files(lines: DataFrame, store: Store) -> DataFrame:
    """Load only files in which every line is readable, and return per-file validation results."""
    with landing.parsed_once(lines) as parsed:
        store.overwrite(FILE_VERDICTS, landing_audit.file_verdicts(parsed))
        file_results = store.read(FILE_VERDICTS)
        rejected_files = file_results.where(~F.col("admitted"))
        store.overwrite(REFUSED_FILES, rejected_files)
        accepted_lines = parsed.join(rejected_files, "file_name", "left_anti")
        store.overwrite_partitions(TICKETS, get_loadable_tickets(accepted_lines))
    return file_results


def replace_markets(raw: DataFrame, store: Store) -> LoadReport:
    """Load a tabular raw export, overwriting the market partitions it contains."""
    validated = raw.withColumn("reason", rejection_reason())
    is_valid = F.col("reason").isNull()
    counts, *_ = run_concurrently(
        store.spark,
        validated.groupBy("reason", F.when(is_valid, F.col("market"))).count().collect,
        lambda: store.overwrite(REJECTED_ROWS, validated.where(~is_valid)),
        lambda: store.overwrite_partitions(
            TICKETS, from_raw(validated.where(is_valid))
        ),
    )
    loaded = {market: count for reason, market, count in counts if not reason}
    return _build_report(
        loaded, skipped={reason: count for reason, _, count in counts if reason}
    )


def import_table(path: str, store: Store) -> LoadReport:
    """Import the market partitions of a curated table written by another tool, such as pandas.

    Timestamps may be timezone-aware or have nanosecond precision. Invalid rows, such as those in a
    ``market=`` directory with no partition value, are quarantined. The source is not modified.
    """
    if not store.spark.read.load(path, "binaryFile", recursiveFileLookup=True).count():
        return LoadReport()
    with configured(store.spark, _NANOS_AS_LONG_CONF), store.change() as change:
        validated = conform_to_schema(
            _read_external_table(store.spark, path)
        ).withColumn("reason", rejection_reason())
        change.replace(REJECTED_IMPORTS, validated.where(F.col("reason").isNotNull()))
        change.replace_partitions(TICKETS, validated.where(F.col("reason").isNull()))
        skipped = dict(
            change.staged(REJECTED_IMPORTS).groupBy("reason").count().collect()
        )
        loaded = rows_per_market(change.staged(TICKETS))
    return _build_report(loaded, skipped)


def quarantine(parsed: DataFrame, store: Store) -> DataFrame:
    """Quarantine rejected lines, keeping entries from other files, and return the full table."""
    rejected = landing_audit.rejected_lines(parsed)
    store.finish_change()
    if store.has(REJECTED_LINES):
        input_files = parsed.select("file_name").distinct()
        with store.change() as change:
            retained = store.read(REJECTED_LINES).join(
                input_files, "file_name", "left_anti"
            )
            change.replace(REJECTED_LINES, retained.unionByName(rejected))
    else:
        store.overwrite(REJECTED_LINES, rejected)
    return store.read(REJECTED_LINES)


def get_loadable_tickets(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed tickets."""
    return from_raw(parsed.where(F.col("outcome") == landing.WRITTEN))


def _add_to_history(tickets: DataFrame, store: Store, markets: Iterable[str]) -> None:
    """Append new rows, so each distinct row's count is the max of its stored and input counts."""
    with store.change() as change:
        existing = store.read(TICKETS).where(partition_filter(TICKETS, markets))
        change.append(TICKETS, tickets.exceptAll(existing))


def _first_unreadable_lines(parsed: DataFrame) -> list[tuple[str, int, str]]:
    rejected = landing_audit.rejected_lines(parsed).drop("raw_line")
    unreadable = rejected.where(F.col("reason").isin(*landing.UNREADABLE))
    return list(
        map(tuple, unreadable.orderBy("file_name", "line_no").take(_MAX_REPORTED_LINES))
    )


def _read_external_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an external Parquet table, parsing ``market`` from the path if the column is missing.

    Spark's partition discovery cannot be used because it rejects a directory named ``market=``.
    """
    df = spark.read.parquet(path, recursiveFileLookup=True)
    if "market" in df.columns:
        return df
    partition_value = percent_decode(
        F.regexp_extract(file_path(), "/market=([^/]*)/[^/]*$", 1)
    )
    market = F.when(
        partition_value != HIVE_DEFAULT_PARTITION,
        F.coalesce(percent_decode(partition_value), partition_value),
    )
    return df.withColumn("market", market)


def _summarise(outcomes: DataFrame) -> LoadReport:
    files_read, loaded, skipped = 0, {}, {}
    for outcome, market, line_count, file_count in outcomes.collect():
        if outcome == landing_audit.ALL_LINES:
            files_read = file_count
        elif outcome == landing.WRITTEN:
            loaded[market] = line_count
        else:
            skipped[outcome] = line_count
    return _build_report(loaded, skipped, files_read)


def _build_report(
    loaded: dict[str, int], skipped: dict[str, int], files_read: int = 0
) -> LoadReport:
    return LoadReport(
        files_read, sum(loaded.values()), dict(sorted(loaded.items())), skipped
    )
