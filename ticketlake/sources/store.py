"""Plain Parquet tables under one root directory, with multi-table commits.

A job that reads from elsewhere can overwrite its output and be rerun after a failure. A job that
rewrites its own input cannot, because a failure would destroy that input. Such a job stages its
output next to the tables, records the paths to swap in a manifest, and only then swaps them.
The next job completes any interrupted swap. A store supports only one writer at a time.

Commits never delete the files they replace: those are archived under ``_changes``, and
``Store.expired_revisions`` lists the directories there that are safe to remove.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.sources.files import Folder, for_each_file
from ticketlake.sources.literal import create_literal_df

log = logging.getLogger(__name__)

_CHANGES_DIR = "_changes"
_PENDING_FILE = "_pending.json"
_PROGRESS_FILE = "_progress.json"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteCommitError(RuntimeError):
    """A commit is only partially applied, so a read could miss or duplicate rows."""


class ConcurrentModificationError(RuntimeError):
    """The commit was rejected because another job modified the store concurrently."""


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: directory name, schema and optional partition column."""

    name: str
    schema: StructType
    partition: str | None = None

    def read_from(self, spark: SparkSession, path: str, *files: str) -> DataFrame:
        """Read the table at ``path``, or only the given ``files``, with the declared schema."""
        reader = spark.read.schema(self.schema)
        df = (
            reader.option("basePath", path).parquet(*files)
            if files
            else reader.parquet(path)
        )
        return df.select(*self.schema.names)

    def writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        """Return a Parquet writer for ``df`` with Snappy compression.

        Rebalancing consolidates each partition into a few large files and splits partitions
        that are too large for one task.
        """
        df = df.select(*self.schema.names)
        if self.partition and rebalance:
            df = df.hint("rebalance", self.partition)
        writer = df.write.format("parquet").option("compression", "snappy")
        return writer.partitionBy(self.partition) if self.partition else writer


class Store:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._swapping = Lock()

    def path(self, table: Table) -> str:
        """Return the path of the table's directory."""
        return self.folder.path(table.name)

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self.folder.exists(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        self.require_whole()
        if not self.has(table):
            return create_literal_df(self.spark, [], table.schema)
        return table.read_from(self.spark, self.path(table))

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        """Read specific files of a table, using paths as returned by ``file_path()``."""
        if not files:
            return create_literal_df(self.spark, [], table.schema)
        return table.read_from(self.spark, self.path(table), *map(unquote, files))

    def expired_revisions(self, keep: int) -> list[str]:
        """List the ``_changes`` directories of all committed revisions except the latest ``keep``.

        No reader or job needs them. A change that is being staged or swapped is never listed.
        """
        self.require_whole()
        cutoff = self.progress().get("revision", 0) - max(keep, 0)
        names = sorted(entry.name for entry in self.folder.entries(_CHANGES_DIR))
        return [
            self.folder.path(f"{_CHANGES_DIR}/{name}")
            for name in names
            if int(name[:8]) <= cutoff
        ]

    def replaced_copies(self, table: Table) -> list[str]:
        """List the directories of table data archived by commits or left by interrupted jobs."""
        pattern = f"{table.name}/[!_.]*"
        paths = self.folder.find(f"{_CHANGES_DIR}/*/*/{pattern}") + self.folder.find(
            f"_rewrite-*/{pattern}"
        )
        return sorted({path.rpartition("/")[0] for path in paths})

    def require_whole(self) -> None:
        """Raise ``IncompleteCommitError`` if a swap is in progress or was interrupted."""
        if self.folder.exists(_PENDING_FILE):
            raise IncompleteCommitError(
                f"rerun the job that was changing {self.folder.location}"
            )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from it."""
        self._overwrite(table, df, "static")

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._overwrite(table, df, "dynamic")

    def rewrite_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite partitions with data derived from the same table, without archiving old files.

        ``df`` is first written to a temporary copy, which is used to recover from a failure.
        """
        with self.folder.scratch(
            "rewrite", needed=lambda: self.folder.exists(_PENDING_FILE)
        ) as work_dir:
            table.writer(df).save(self.folder.path(f"{work_dir}/{table.name}"))
            table_spec = [table.name, table.schema.jsonValue(), table.partition]
            self.begin_swap(
                {"work": work_dir, "rewrite": table_spec, "retire": [], "publish": []}
            )

    def begin_swap(self, manifest: dict) -> None:
        """Record the manifest with a single rename (the commit point), then apply the swap."""
        self.folder.write_json(f"{manifest['work']}/swap.json", manifest)
        self.folder.move(f"{manifest['work']}/swap.json", _PENDING_FILE)
        self.finish_change()

    def progress(self) -> dict:
        """Complete any pending swap and return the last commit's metadata, such as feed offsets."""
        self.finish_change()
        return (
            self.folder.read_json(_PROGRESS_FILE)
            if self.folder.exists(_PROGRESS_FILE)
            else {}
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Yield a ``Change`` for staging writes, and commit them together if the block succeeds."""
        change = Change(self)
        yield change
        change.commit()

    def finish_change(self) -> None:
        """Apply the pending swap, if any, skipping moves that have already completed."""
        with self._swapping:
            if self.folder.exists(_PENDING_FILE):
                self._swap(self.folder.read_json(_PENDING_FILE))

    def _swap(self, manifest: dict) -> None:
        """Archive all replaced paths, then publish all staged paths.

        Object stores rename by copying one file at a time, so a failure can leave a directory
        split between source and destination. Both phases are therefore resumable.
        """
        folder, work_dir = self.folder, manifest["work"]
        attempt_dir = f"{work_dir}/attempt-{uuid.uuid4().hex}"
        cleared_marker = f"{work_dir}/cleared"

        def archive(name: str) -> None:
            if folder.exists(name):
                folder.move(name, f"{attempt_dir}/{name}")

        def publish(name: str) -> None:
            staged_path = f"{work_dir}/staged/{name}"
            if not folder.exists(name):
                folder.move(staged_path, name)
            elif not folder.is_file(name):
                for entry in folder.entries(staged_path):
                    publish(f"{name}/{entry.name}")

        if "rewrite" in manifest:
            name, schema_json, partition_col = manifest["rewrite"]
            table = Table(name, StructType.fromJson(schema_json), partition_col)
            staged_df = table.read_from(self.spark, folder.path(f"{work_dir}/{name}"))
            self._write(table.writer(staged_df, rebalance=False), table, "dynamic")
        if not folder.exists(cleared_marker):
            for_each_file(archive, manifest["retire"] + manifest["publish"])
            folder.create(cleared_marker)
        for_each_file(publish, manifest["publish"])
        archive(_PENDING_FILE)
        log.info("changed %s through %s", folder.location, work_dir)

    def _overwrite(self, table: Table, df: DataFrame, overwrite_mode: str) -> None:
        self.finish_change()
        self._write(table.writer(df), table, overwrite_mode)

    def _write(
        self, writer: DataFrameWriter, table: Table, overwrite_mode: str
    ) -> None:
        writer.option("partitionOverwriteMode", overwrite_mode).mode("overwrite").save(
            self.path(table)
        )


class Change:
    """A transaction whose staged writes are invisible until commit. Allows one write per table.

    ``progress`` is committed together with the tables, so a job's input is never applied without
    being recorded as processed. ``revision`` is the commit's sequence number, starting at 1.
    """

    def __init__(self, store: Store):
        self.store = store
        self.progress = store.progress()
        self.revision = self.progress["revision"] = self.progress.get("revision", 0) + 1
        self._folder = store.folder
        self._work = f"{_CHANGES_DIR}/{self.revision:08d}-{uuid.uuid4().hex}"
        self._publish: list[str] = []
        self._retire: list[str] = []

    def replace(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Replace the whole table."""
        self._stage(table, table.writer(df, rebalance))
        self._publish.append(table.name)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        covering: Iterable = (),
        rebalance: bool = True,
    ) -> None:
        """Replace the partitions present in ``df`` and drop any others listed in ``covering``."""
        staging_dir = self._stage(table, table.writer(df, rebalance))
        staged_partitions = {entry.name for entry in self._folder.entries(staging_dir)}
        covered_values = {
            HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
            for value in covering
        }
        self._publish += [f"{table.name}/{name}" for name in staged_partitions]
        self._retire += [
            f"{table.name}/{entry.name}"
            for entry in self._folder.entries(table.name)
            if entry.name not in staged_partitions
            and unquote(entry.name.partition("=")[2]) in covered_values
        ]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        staging_dir = self._stage(table, table.writer(df))
        for entry in self._folder.entries(staging_dir):
            if entry.is_folder:
                files = self._folder.entries(f"{staging_dir}/{entry.name}")
                self._publish += [
                    f"{table.name}/{entry.name}/{file.name}" for file in files
                ]
            else:
                self._publish.append(f"{table.name}/{entry.name}")

    def replace_files(self, table: Table, df: DataFrame, files: Iterable[str]) -> None:
        """Replace ``files`` with the rows of ``df``, using paths as returned by ``file_path()``."""
        self.append(table, df)
        depth = 3 if table.partition else 2
        self._retire += ["/".join(unquote(path).split("/")[-depth:]) for path in files]

    def staged(self, table: Table) -> DataFrame:
        """Read the rows staged for ``table``. The result is only valid until commit."""
        return table.read_from(
            self.store.spark, self._folder.path(self._staging(table.name))
        )

    def commit(self) -> None:
        """Publish all staged writes together with the progress metadata."""
        if self.store.progress().get("revision", 0) != self.revision - 1:
            raise ConcurrentModificationError(
                f"{self._folder.location} takes one writer at a time"
            )
        self._folder.write_json(self._staging(_PROGRESS_FILE), self.progress)
        manifest = {
            "work": self._work,
            "retire": self._retire,
            "publish": [*self._publish, _PROGRESS_FILE],
        }
        self.store.begin_swap(manifest)

    def _staging(self, name: str) -> str:
        return f"{self._work}/staged/{name}"

    def _stage(self, table: Table, writer: DataFrameWriter) -> str:
        staging_dir = self._staging(table.name)
        writer.save(self._folder.path(staging_dir))
        return staging_dir


def file_path() -> Column:
    """Return each row's source file path. Filtering on it prunes other files from the scan."""
    return F.col("_metadata.file_path")


def partition_filter(table: Table, values: Iterable) -> Column:
    """Build a predicate that prunes ``table`` to the partition ``values``, which may include null."""
    values = list(values)
    partition_col = F.col(table.partition)
    in_values = partition_col.isin([value for value in values if value is not None])
    return in_values | partition_col.isNull() if None in values else in_values
