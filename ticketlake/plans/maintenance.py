"""Jobs that rewrite the curated table in place. Interruptions never lose or duplicate rows."""

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticketlake.operators.skew import prefilter_by_keys
from ticketlake.operators.versions import get_current_versions, get_latest_tickets
from ticketlake.schema import CURATED_FIELDS, DELIVERY_SCHEMA, TEXT, columns
from ticketlake.session import configured, materialise
from ticketlake.sources.curated import TICKETS, rejection_reason
from ticketlake.sources.store import Store, Table, file_path

TARGET_FILE_BYTES = 128 * 1024 * 1024
MARKETS_PER_CHANGE = 32

# By default, Spark runs a union of single-partition DataFrames as a single task.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}

REJECTED_DELIVERIES = Table(
    "rejected_deliveries", columns(*DELIVERY_SCHEMA, reason=TEXT)
)


class RowCountMismatchError(RuntimeError):
    """Raised when two copies of the same data have different row counts per market."""


@dataclass(frozen=True)
class UpsertReport:
    """Ticket counts per upsert action and the number of quarantined deliveries."""

    inserted: int
    replaced: int
    left_alone: int
    deliveries_set_aside: int


@dataclass(frozen=True)
class CompactionReport:
    """Data file counts per market before and after compaction."""

    files_before: dict[str, int]
    files_after: dict[str, int]


def deduplicate(tickets: DataFrame, store: Store) -> None:
    """Replace the curated table with the latest row per ticket; ``tickets`` may be that table."""
    with store.change() as change:
        change.replace(TICKETS, get_latest_tickets(tickets))


def upsert(deliveries: DataFrame, store: Store) -> UpsertReport:
    """Merge a change feed into the curated table, ignoring stale updates.

    A ticket's latest delivery replaces all of its existing rows across markets, unless one of them
    is at least as recent. Matching scans only two columns of the table, and only files containing
    a replaced row are read in full and rewritten.
    """
    with store.change() as change:
        validated = deliveries.withColumn("reason", rejection_reason())
        change.replace(
            REJECTED_DELIVERIES, validated.filter(F.col("reason").isNotNull())
        )
        rejected_count = change.staged(REJECTED_DELIVERIES).count()

        store.folder.create(TICKETS.name)
        existing = store.read(TICKETS)
        candidates = materialise(
            get_current_versions(deliveries.filter(rejection_reason().isNull()))
        )
        ticket_files = materialise(_locate_ticket_files(existing, candidates))
        upsert_plan = materialise(_plan_upsert_actions(candidates, ticket_files))
        counts = Counter(dict(upsert_plan.groupBy("action").count().collect()))
        if counts["inserted"] or counts["replaced"]:
            replaced_ids = upsert_plan.filter(F.col("action") == "replaced").select(
                "ticket_id"
            )
            stale_files = (
                ticket_files.join(replaced_ids, "ticket_id", "left_semi")
                .select("file")
                .distinct()
            )
            paths = [row.file for row in stale_files.collect()]
            retained = store.read_files(TICKETS, paths).join(
                replaced_ids, "ticket_id", "left_anti"
            )
            upserts = upsert_plan.filter(F.col("action") != "left_alone").drop("action")
            change.replace_files(TICKETS, retained.unionByName(upserts), paths)
    return UpsertReport(
        counts["inserted"], counts["replaced"], counts["left_alone"], rejected_count
    )


def compact(
    store: Store,
    target_bytes: int = TARGET_FILE_BYTES,
    markets_per_change: int = MARKETS_PER_CHANGE,
) -> CompactionReport:
    """Compact small files until no market exceeds twice the target file count for its size.

    Files are coalesced without a shuffle and committed only after their row counts are verified.
    Merged files compress better than their inputs, so a market may need a second pass. Each market
    adds a branch to the query plan, so they are processed in batches of ``markets_per_change``.
    """

    def needs_compaction(stats: Row) -> bool:
        return stats.files > math.ceil(2 * stats.bytes / target_bytes)

    store.finish_change()
    before = after = (
        _collect_file_stats(store.read(TICKETS)) if store.has(TICKETS) else {}
    )
    pending_markets = {
        market: stats for market, stats in before.items() if needs_compaction(stats)
    }
    while pending_markets:
        batch = dict(islice(pending_markets.items(), markets_per_change))
        after = after | _merge_files(store, batch, target_bytes)
        pending_markets = {
            market: after[market]
            for market, previous in pending_markets.items()
            if market not in batch
            or needs_compaction(after[market])
            and after[market].files < previous.files
        }
    return CompactionReport(
        _stat_by_market(before, "files"), _stat_by_market(after, "files")
    )


def check_row_counts(expected: dict[str, int], actual: dict[str, int]) -> None:
    """Raise ``RowCountMismatchError`` if any market in ``expected`` has a different row count."""
    mismatches = {
        m: (count, actual.get(m, 0))
        for m, count in expected.items()
        if actual.get(m, 0) != count
    }
    if mismatches:
        raise RowCountMismatchError(f"expected and found rows differ: {mismatches}")


def _locate_ticket_files(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the files containing each candidate ticket, with its latest update time per file."""
    row_locations = existing.select(
        "ticket_id", "updated_at", file_path().alias("file")
    )
    return (
        prefilter_by_keys(row_locations, candidates, "ticket_id")
        .groupBy("ticket_id", "file")
        .agg(F.max("updated_at").alias("stored_at"))
        .join(candidates, "ticket_id", "left_semi")
    )


def _plan_upsert_actions(candidates: DataFrame, ticket_files: DataFrame) -> DataFrame:
    """Assign an upsert action to the latest version of each delivered ticket."""
    existing_versions = ticket_files.groupBy("ticket_id").agg(
        F.max("stored_at").alias("stored_at"), F.count("*").alias("files")
    )
    action = (
        F.when(F.col("files").isNull(), "inserted")
        .when(F.col("stored_at") >= F.col("updated_at"), "left_alone")
        .otherwise("replaced")
    )
    joined = candidates.join(existing_versions, "ticket_id", "left")
    return joined.select(*CURATED_FIELDS, action.alias("action"))


def _merge_files(
    store: Store, market_stats: dict[str, Row], target_bytes: int
) -> dict[str, Row]:
    """Rewrite the given markets with one task per output file, and return their new file stats."""
    existing = store.read(TICKETS)
    market_dfs = (
        existing.filter(F.col("market") == market).coalesce(
            math.ceil(stats.bytes / target_bytes)
        )
        for market, stats in market_stats.items()
    )
    with configured(
        store.spark, _DISABLE_UNION_PARTITIONING_CONF
    ), store.change() as change:
        change.replace_partitions(
            TICKETS, reduce(DataFrame.union, market_dfs), rebalance=False
        )
        merged_stats = _collect_file_stats(change.staged(TICKETS))
        check_row_counts(
            _stat_by_market(market_stats, "rows"), _stat_by_market(merged_stats, "rows")
        )
    return merged_stats


def _collect_file_stats(tickets: DataFrame) -> dict[str, Row]:
    """Collect file, byte and row counts per market without reading any data columns."""
    per_file = tickets.groupBy("market", file_path(), "_metadata.file_size").count()
    per_market = per_file.groupBy("market").agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("rows"),
    )
    return {row.market: row for row in per_market.collect()}


def _stat_by_market(market_stats: dict[str, Row], stat_name: str) -> dict[str, int]:
    return {market: row[stat_name] for market, row in market_stats.items()}
