"""Folder operations on any file system that Spark is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from ordermill.errors import StorageError


@dataclass(frozen=True)
class Arrivals:
    """Options for a streaming file source.

    ``max_batch_bytes`` splits a backlog into micro-batches, oldest files first, so modification times must match the
    intended processing order. Files more than ``max_age_days`` older than the newest file seen are no longer tracked
    and are silently skipped.
    """

    max_batch_bytes: int | None = None
    max_age_days: int = 36_500

    @property
    def options(self) -> dict[str, str]:
        rate_limit = (
            {"maxBytesPerTrigger": str(self.max_batch_bytes)}
            if self.max_batch_bytes
            else {}
        )
        return {"maxFileAge": f"{self.max_age_days}d", **rate_limit}


@dataclass(frozen=True)
class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that DataFrame readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI, with a scheme that PyArrow recognizes."""
        return (
            self._system.makeQualified(self._location)
            .toUri()
            .toString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> Folder:
        if not self._system.mkdirs(self._location):
            raise StorageError(f"cannot create {self.path}")
        return self

    def temporary_child(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise StorageError(f"{child.path} already exists")
        child.create()._system.deleteOnExit(child._location)
        return child

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names of entries matching a glob pattern, in descending order."""
        matches = self._system.globStatus((self / pattern)._location) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def move_to(self, target: Folder) -> None:
        """Rename this folder, failing if the target already exists."""
        if target.exists() or not self._system.rename(self._location, target._location):
            raise StorageError(f"cannot rename {self.path} to {target.path}")
