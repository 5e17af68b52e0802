"""Incremental table updates that apply changes from a feed without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.schema import INT, columns
from ticketlake.sources.store import Change, Store, Table, partition_filter

BUCKETS_SETTING = "spark.ticketlake.liveBuckets"

_DEFAULT_NUM_BUCKETS = 16


@dataclass(frozen=True)
class PerTicketTable:
    """A plain Parquet table with one row per ``ticket_id``, partitioned by a hash of that ID.

    A change reads and rewrites only the buckets containing its tickets. The bucket count is read
    from ``spark.ticketlake.liveBuckets`` on the first write and is fixed from then on.
    """

    name: str
    schema: StructType

    def read(self, store: Store, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the ticket IDs in ``among``."""
        df = store.read(self._table)
        if among is not None and store.has(self._table):
            lookup_keys = self._bucketed(among.select("ticket_id"), store.progress())
            df = df.filter(partition_filter(self._table, _collect_buckets(lookup_keys)))
            df = df.join(lookup_keys.distinct(), "ticket_id", "left_semi")
        return df.select(*self.schema.names)

    def put(self, change: Change, updates: DataFrame) -> None:
        """Upsert ``updates``, which must contain at most one row per ticket."""
        self.sync(change, updates, F.lit(True))

    def sync(self, change: Change, updates: DataFrame, condition: Column) -> None:
        """Upsert the ``updates`` that satisfy ``condition`` and delete those that do not."""
        store, table = change.store, self._table
        num_buckets = int(
            store.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_NUM_BUCKETS))
        )
        change.progress.setdefault(f"buckets-{self.name}", num_buckets)
        updates = self._bucketed(updates, change.progress)
        result = updates.filter(condition).select(*table.schema.names)
        changed_buckets = []
        if store.has(table):
            existing = store.read(table).filter(
                partition_filter(table, _collect_buckets(updates))
            )
            outdated = existing.join(updates, "ticket_id", "left_semi")
            changed_buckets = _collect_buckets(result.unionByName(outdated))
            unchanged = existing.filter(partition_filter(table, changed_buckets)).join(
                updates, "ticket_id", "left_anti"
            )
            result = result.unionByName(unchanged)
        change.replace_partitions(table, result, covering=changed_buckets)

    @property
    def _table(self) -> Table:
        return Table(self.name, columns(*self.schema, bucket=INT), partition="bucket")

    def _bucketed(self, df: DataFrame, progress: dict) -> DataFrame:
        num_buckets = F.lit(progress[f"buckets-{self.name}"])
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64("ticket_id"), num_buckets).cast("int")
        )


def apply_count_deltas(
    change: Change, table: Table, deltas: DataFrame, measures: Sequence[str]
) -> None:
    """Add signed ``deltas`` to a table of counts, dropping groups whose counts all reach zero.

    For a partitioned table, only partitions with a non-zero net delta in some count are rewritten.
    """
    keys = [name for name in table.schema.names if name not in measures]
    existing = change.store.read(table)

    def compute_net_counts(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
        return sums.filter(" OR ".join(f"{name} != 0" for name in measures))

    deltas = deltas.select(*table.schema.names)
    if not table.partition:
        change.replace(table, compute_net_counts(existing.union(deltas)))
        return
    deltas = compute_net_counts(deltas).persist()
    try:
        changed_partitions = [
            row[0] for row in deltas.select(table.partition).distinct().collect()
        ]
        totals = compute_net_counts(
            existing.filter(partition_filter(table, changed_partitions)).unionByName(
                deltas
            )
        )
        # There are many tiny partitions, so spread them evenly across tasks rather than by size.
        num_tasks = deltas.sparkSession.sparkContext.defaultParallelism
        totals = totals.repartition(num_tasks, table.partition)
        change.replace_partitions(
            table, totals, covering=changed_partitions, rebalance=False
        )
    finally:
        deltas.unpersist()


def _collect_buckets(df: DataFrame) -> list[int]:
    return df.agg(F.collect_set("bucket")).first()[0]
