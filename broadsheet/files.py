"""File utilities for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._as_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def discard_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only on a directory this run has just created."""
        self._fs.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory recursively. Use only on a directory this run created."""
        self._fs.delete(self._location, True)

    def contains(self, other: HadoopDirectory) -> bool:
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self._location, name))

    def holds_visible_data(self) -> bool:
        """Return whether a plain Spark read of this path would find files."""
        return self._fs.isFile(self._location) or bool(self._matches("[!_.]*"))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._as_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = self._as_path(self._location, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            temp_path, self._as_path(self._location, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._as_path(self._location, pattern)) or []
