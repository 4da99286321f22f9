"""Directory operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory path with the Hadoop FileSystem operations used by tables and streams."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._made_here = self._made_here
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_file(self, name: str) -> bytes:
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to this directory and return its path. Fails if the file exists."""
        target = self / name
        with closing(self._file_system.create(target._location, False)) as stream:
            stream.write(content)
        return target.path

    def date_file(self, name: str, modified_ms: int) -> None:
        self._file_system.setTimes((self / name)._location, modified_ms, -1)

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` to create this directory, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        write_fn(self.path)
        self._made_here = True

    def publish(self, write_fn: Callable[[str], None], replace: bool = False) -> None:
        """Create the directory like ``fill``, but atomically, so readers never see partial output.

        Files are written to a staging directory that Spark readers ignore, which is then renamed.
        With ``replace``, an existing directory is first moved to a ``_replaced-*`` sibling.
        """
        staging = self._hidden_sibling("staging")
        staging.fill(write_fn)
        if replace and self.exists():
            self.move_to(self._hidden_sibling("replaced"))
        staging.move_to(self)

    def move_to(self, target: Folder) -> Folder:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")
        target._made_here = self._made_here
        return target

    def discard(self) -> None:
        """Delete the directory. Allowed only on the instance that created it, or its children."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made in this run")
        self._file_system.delete(self._location, True)
        self._made_here = False

    def _hidden_sibling(self, prefix: str) -> Folder:
        parent = self._file_system.makeQualified(self._location).getParent()
        return Folder(self.spark, f"{parent.toString()}/_{prefix}-{uuid.uuid4().hex}")

    def _matches(self, pattern: str) -> Sequence:
        return self._file_system.globStatus((self / pattern)._location) or []

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
