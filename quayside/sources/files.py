"""Paths on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder accessed through the session's Hadoop configuration.

    A path created from a ``parent`` reuses its Hadoop FileSystem, which saves JVM calls.
    """

    def __init__(
        self, spark: SparkSession, path: str, parent: StoragePath | None = None
    ):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self._text

    def __eq__(self, other: object) -> bool:
        return isinstance(other, StoragePath) and self._text == other._text

    def __hash__(self) -> int:
        return hash(self._text)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}", parent=self)

    @property
    def pattern(self) -> str:
        """The glob-escaped path, since Spark readers treat every path as a glob pattern."""
        return _escape_glob(self._text)

    def absolute(self) -> str:
        """Return the fully qualified path, as required for catalog locations."""
        return self._system.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the physical location of an existing path, resolving any mount points."""
        return self._system.resolvePath(self._path).toString()

    def sql_literal(self) -> str:
        escaped = self.absolute().replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the whole listing as one string to avoid a JVM round trip per entry.
        jvm = self.spark._jvm
        statuses = self._system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        parent = paths[0].toString().rpartition("/")[0] if listing else ""
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    def size(self) -> int:
        """Return the total size in bytes, including everything under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return when the file or the folder's listing was last modified, in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self.write_bytes(b"")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, raising an error if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        if self._parent:
            return self._parent._system
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(StoragePath):
    """A folder created by the current run. Only managed folders can be removed."""

    def __init__(self, parent: StoragePath, name: str):
        super().__init__(parent.spark, str(parent / name), parent)
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self, name: str = "") -> None:
        """Remove the folder, or only the file ``name`` inside it."""
        self._system.delete((self / name)._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def parquet_scan_sql(folders: Sequence[StoragePath]) -> str:
    """Return SQL that reads the Parquet files under ``folders``, with one scan per sibling group."""
    scans = []
    for parent, siblings in groupby(folders, lambda folder: folder._parent):
        names = ",".join(str(folder).rpartition("/")[2] for folder in siblings)
        pattern = f"{_escape_glob(parent.absolute())}/{{{names}}}".replace("`", "``")
        scans.append(
            f"SELECT * FROM parquet.`{pattern}` WITH (recursiveFileLookup true)"
        )
    return f"({' UNION ALL '.join(scans)})"


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
