"""Small-file operations on any file system configured in Spark: HDFS, object store or local."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, as in Spark's own readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self.location = spark, location
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI, including the scheme."""
        return quote(self._system.makeQualified(self._path).toString(), safe="/:@")

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self._system.makeQualified(self._path).getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names of files matching a glob, including hidden files."""
        return [
            entry.getPath().getName() for entry in self._glob(pattern) if entry.isFile()
        ]

    def count_matching(self, pattern: str) -> int:
        """Count the entries matching a glob without fetching their names."""
        return len(self._glob(pattern))

    def empty_files(self, pattern: str) -> Iterator[str]:
        """Yield the names of zero-byte files matching a glob."""
        for entry in self._glob(pattern):
            if entry.isFile() and not entry.getLen():
                yield entry.getPath().getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def child(self, name: str) -> Folder:
        """Return the child entry ``name``, which need not exist."""
        return Folder(self._spark, f"{self.location.rstrip('/')}/{name}")

    def move_to(self, target: Folder) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.location} to {target.location}")

    def finish_move_to(self, target: Folder) -> None:
        """Like ``move_to``, but idempotent: safe to retry after a partial or completed move.

        On an object store each file is copied atomically, but its source is deleted only later.
        Leftover source files are moved to a hidden directory next to the target.
        """
        if self.exists() and target.exists():
            self._move_missing_to(target)
            leftovers_path = (
                f"{posixpath.dirname(target.location)}/_leftovers-{uuid.uuid4().hex}"
            )
            target = Folder(self._spark, leftovers_path)
        if self.exists():
            self.move_to(target)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._system.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_empty(self, name: str) -> None:
        """Create a zero-byte file, failing if it already exists."""
        self._system.create(self._new_path(self._path, name), False).close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by another run"
            )

    def _glob(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._new_path(self._path, pattern)) or []

    def _move_missing_to(self, target: Folder) -> None:
        if not target.exists():
            self.move_to(target)
        elif self._system.getFileStatus(self._path).isDirectory():
            for name in self.names():
                self.child(name)._move_missing_to(target.child(name))


class TemporaryFolder(Folder):
    """A new, randomly named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
