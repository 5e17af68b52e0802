"""Directory operations using the Hadoop FileSystem API, for any storage that Spark supports."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Hadoop's checksummed local file system cannot open file names that contain a colon.
NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int


class Folder:
    """A directory on shared storage, which may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in NO_LOCAL_CHECKSUM_OPTIONS.items():
            self._settings.set(key, value)
        self._storage = root.getFileSystem(self._settings)
        qualified_path = self._storage.makeQualified(root)
        self.location: str = qualified_path.toString()
        self.url_path: str = qualified_path.toUri().getRawPath()

    def path(self, name: str = "") -> str:
        """Return the full path of ``name``."""
        return f"{self.location}/{name}" if name else self.location

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._storage.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a file."""
        return (
            self.exists(name) and self._storage.getFileStatus(self._at(name)).isFile()
        )

    def create(self, name: str = "") -> None:
        """Create the directory ``name`` and its parents if they do not exist."""
        self._storage.mkdirs(self._at(name))

    def entries(self, name: str = "") -> Iterator[DirectoryEntry]:
        """Yield the direct children of ``name``, skipping hidden entries as Spark does."""
        if not self.exists(name):
            return
        for status in self._storage.listStatus(self._at(name)):
            child_name = status.getPath().getName()
            if not child_name.startswith(("_", ".")):
                yield DirectoryEntry(child_name, status.isDirectory(), status.getLen())

    def count(self, pattern: str) -> int:
        """Count the direct children that match a glob pattern."""
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._storage.listStatus(self._at(""), glob_filter))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        statuses = self._storage.globStatus(self._at(pattern))
        return sorted(status.getPath().toString() for status in statuses)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        target_path = self._at(target)
        if self._storage.exists(target_path):
            raise FileExistsError(self.path(target))
        self._storage.mkdirs(target_path.getParent())
        if not self._storage.rename(self._at(source), target_path):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def copy_hidden_files(self, suffix: str, target: "Folder") -> int:
        """Copy the files ending in ``suffix`` that Spark would skip, and return the number found.

        The copies in ``target`` get percent-encoded names and keep their modification times.
        Existing copies are skipped, and each new copy becomes visible only once it is complete.
        """
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        glob_matches = self._storage.listStatus(
            self._at(""), hadoop_fs.GlobFilter(f"[_.]*{suffix}")
        )
        exact_matches = (
            [self._storage.getFileStatus(self._at(suffix))]
            if self.exists(suffix)
            else []
        )
        files = [
            status for status in (*glob_matches, *exact_matches) if status.isFile()
        ]
        for status in files:
            name = status.getPath().getName()
            encoded_name = f"%{ord(name[0]):X}{quote(name[1:])}"
            if not target.exists(encoded_name):
                temp_path = target._at(f"_{encoded_name}")
                hadoop_fs.FileUtil.copy(
                    self._storage,
                    status.getPath(),
                    target._storage,
                    temp_path,
                    False,
                    self._settings,
                )
                target._storage.setTimes(temp_path, status.getModificationTime(), -1)
                target.move(f"_{encoded_name}", encoded_name)
        return len(files)

    @contextmanager
    def scratch(self, prefix: str, needed: Callable[[], bool] = bool) -> Iterator[str]:
        """Yield the name of a new hidden subdirectory, deleted on exit unless ``needed()`` is true."""
        name = f"_{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            if not needed():
                self._storage.delete(self._at(name), True)

    def write_json(self, name: str, content: dict) -> None:
        """Write a small JSON file, which must not already exist."""
        stream = self._storage.create(self._at(name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        stream = self._storage.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _at(self, name: str):
        return self._new_path(self.path(name))


def for_each_file(operation: Callable[..., None], *names: Iterable[str]) -> None:
    """Call ``operation`` for each name concurrently to offset storage latency."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(operation, *names))


def percent_decode(encoded: Column) -> Column:
    """Decode a URL component, preserving plus signs. Return null if it is malformed."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
