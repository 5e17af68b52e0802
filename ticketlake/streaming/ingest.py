"""Streaming ingestion from the landing directory."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from ticketlake.operators.landing_audit import rejected_lines
from ticketlake.plans.load import REJECTED_LINES, get_loadable_tickets
from ticketlake.session import run_concurrently
from ticketlake.sources import landing
from ticketlake.sources.curated import TICKETS
from ticketlake.sources.files import Folder
from ticketlake.sources.store import Change, Store
from ticketlake.streaming.runner import FILES_PER_BATCH, run_stream


def ingest_landing(
    landing_path: str,
    store: Store,
    every: timedelta | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append tickets from new files to the curated table and quarantine rejected lines.

    The table remains a plain Parquet directory that the batch jobs can merge and compact.
    """

    def append_batch(lines: DataFrame, change: Change) -> None:
        with landing.parsed_once(lines) as parsed_lines:
            run_concurrently(
                store.spark,
                lambda: change.append(TICKETS, get_loadable_tickets(parsed_lines)),
                lambda: change.append(REJECTED_LINES, rejected_lines(parsed_lines)),
            )

    landing_dir = Folder(store.spark, landing_path)
    copies_dir = Folder(store.spark, store.folder.path("hidden_landing_files"))
    lines = landing.stream_lines(store.spark, landing_dir, copies_dir, files_per_batch)
    copy_hidden_files = partial(
        landing_dir.copy_hidden_files, landing.FILE_ENDING, copies_dir
    )
    run_stream(lines, store, "ingest_landing", append_batch, every, copy_hidden_files)
