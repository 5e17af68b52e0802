"""Helpers for running streaming queries that commit each micro-batch to a store exactly once."""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketlake.schema import DELIVERY_SCHEMA
from ticketlake.session import configured
from ticketlake.sources.files import Folder
from ticketlake.sources.store import Change, Store

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the change feed as a stream from a Parquet directory or a single Parquet file."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    source_path = f"{parent}/{{{name}}}" if Folder(spark, path).is_file() else str(path)
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(source_path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and latest batch timestamps match.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream.columns
    )
    distinct_rows = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    return distinct_rows.filter("_is_new").drop("_is_new")


def run_stream(
    stream: DataFrame,
    store: Store,
    job: str,
    apply_batch: Callable[[DataFrame, Change], None],
    every: timedelta | None = None,
    prepare: Callable[[], object] = lambda: None,
) -> None:
    """Call ``apply_batch`` with each batch's new or updated rows and a ``Change`` for its writes.

    The batch ID is committed together with the writes, so a batch replayed after a restart is not
    applied twice. ``prepare`` is called before the query starts and then at every interval.
    """
    checkpoint_dir = checkpoint_name(job)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress_key = (
            f"stream-{store.folder.read_json(f'{checkpoint_dir}/metadata')['id']}"
        )
        if batch_id <= store.progress().get(progress_key, -1):
            log.info("%s: batch %d was applied before the last stop", job, batch_id)
            # The batch must still be executed so that Spark commits its state.
            batch.write.format("noop").mode("overwrite").save()
            return
        with store.change() as change:
            apply_batch(batch, change)
            change.progress[progress_key] = batch_id
        log.info("%s: applied batch %d", job, batch_id)

    store.finish_change()
    prepare()
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with running(writer, store, job, every) as query:
        while every and not query.awaitTermination(math.ceil(every.total_seconds())):
            prepare()


@contextmanager
def running(
    writer: DataStreamWriter, store: Store, job: str, every: timedelta | None
) -> Iterator[StreamingQuery]:
    """Start a streaming query and await its termination on exit, or stop it if the block raises."""
    if every:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # Existing session settings take precedence. A query copies the configuration when it starts.
    state_conf = {
        key: store.spark.conf.get(key, value)
        for key, value in _STATE_STORE_CONF.items()
    }
    with _QUERY_START_LOCK, configured(store.spark, state_conf):
        query = writer.start(checkpointLocation=store.folder.path(checkpoint_name(job)))
    try:
        yield query
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def settled(batch: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Materialize a batch to temporary Parquet files so it can be reused within the block.

    Otherwise, every action on the batch would re-execute its stateful operators.
    """
    with store.folder.scratch("batch") as temp_dir:
        path = store.folder.path(f"{temp_dir}/rows")
        batch.write.parquet(path)
        yield store.spark.read.schema(batch.schema).parquet(path)


def checkpoint_name(job: str) -> str:
    """Return the job's checkpoint directory, relative to the store root."""
    return f"_checkpoints/{job}"
