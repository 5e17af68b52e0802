"""Export tickets to a landing folder as batched JSON-Lines files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.functions.clock import to_naive_utc
from ticketlake.operators import kpi
from ticketlake.schema import RAW_SCHEMA
from ticketlake.session import run_concurrently
from ticketlake.sources.curated import to_raw
from ticketlake.sources.files import Folder
from ticketlake.sources.landing import FILE_ENDING

BATCH_SIZE = 1000

# Only the CSV writer supports a custom file extension, so JSON is written as one unquoted column.
# With FileOutputCommitter algorithm v2, each task moves its own completed files into place.
_JSONL_WRITE_OPTIONS = {
    "extension": FILE_ENDING.lstrip("."),
    "sep": "\t",
    "quote": "",
    "escapeQuotes": "false",
    "compression": "none",
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class ExportReport:
    """Summary of an export run. ``file_pattern`` matches only the files from that run."""

    tickets: int
    files: int
    breach_pct: float | None
    tickets_per_severity: dict[str | None, int]
    file_pattern: str


def export_tickets(
    tickets: DataFrame, location: str, batch_size: int = BATCH_SIZE
) -> ExportReport:
    """Append typed tickets to ``location`` in the raw format, up to ``batch_size`` per file."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    (file_count, pattern), (*severity_rows, total_row) = run_concurrently(
        tickets.sparkSession,
        lambda: write_raw(to_raw(tickets), location, batch_size),
        lambda: kpi.breach_by_severity(tickets).collect(),
    )
    return ExportReport(
        tickets=total_row.total,
        files=file_count,
        breach_pct=total_row.breach_pct,
        tickets_per_severity={row.severity: row.total for row in severity_rows},
        file_pattern=pattern,
    )


def write_raw(
    raw: DataFrame, location: str, batch_size: int = BATCH_SIZE
) -> tuple[int, str]:
    """Write raw tickets as ``tickets_<time>_<run>-*.jsonl`` and return the file count and glob.

    Executors name the files and make them visible only once complete, so a concurrent load never
    reads a partial file. Concurrent exports to the same folder are not supported.
    """
    folder = Folder(raw.sparkSession, location)
    prefix = f"tickets_{to_naive_utc():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    lines = raw.select(
        F.to_json(F.struct(*RAW_SCHEMA.names), {"ignoreNullFields": "false"})
    )
    options = _JSONL_WRITE_OPTIONS | {
        "mapreduce.output.basename": prefix,
        "maxRecordsPerFile": batch_size,
    }
    lines.write.options(**options).csv(folder.location, mode="append")
    pattern = f"{prefix}-*{FILE_ENDING}"
    return folder.count(pattern), pattern


def read_export(spark: SparkSession, location: str, file_pattern: str) -> DataFrame:
    """Read the raw tickets written by a single export run."""
    return spark.read.schema(RAW_SCHEMA).json(
        location, pathGlobFilter=file_pattern, mode="FAILFAST"
    )
