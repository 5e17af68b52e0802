"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.files import Folder

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_RUN_DIR_KEY = "spark.ticketlake.runFolder"
_NARROW_ROWS_PER_FILE = 250_000

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site costs several calls to the JVM per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "ticketlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """Use a new temporary directory for intermediate results and delete it on exit.

    DataFrames built inside the block must be written or collected before it exits.
    """
    shared_dir = Folder(spark, get_shared_dir(spark))
    with shared_dir.scratch("run") as name, configured(
        spark, {_RUN_DIR_KEY: shared_dir.path(name)}
    ):
        yield


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    parent_dir = spark.conf.get(_RUN_DIR_KEY, None) or get_shared_dir(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics: a join broadcasts the result only if it is small, and otherwise shuffles it in a
    way that lets adaptive query execution split skewed partitions.

    For narrow rows, pass an upper bound on the row count as ``at_most`` to repartition into a few
    files first. This is cheaper than writing one small file per shuffle partition.
    """
    if at_most is not None:
        df = df.repartition(at_most // _NARROW_ROWS_PER_FILE + 2)
    spark = df.sparkSession
    path = new_temp_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
