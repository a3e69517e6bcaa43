"""Directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a file system accessible to the session. The path does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> Self:
        """The parent directory."""
        return type(self)(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def uri(self) -> str:
        """Return the fully qualified URI, even for a path on the default file system."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._hadoop
        return fs.exists(path)

    def matching(self, pattern: str) -> list[Self]:
        """List the paths under this directory that match a glob pattern."""
        fs, path = (self / pattern)._hadoop
        statuses = fs.globStatus(path) or ()
        return [
            type(self)(self.spark, status.getPath().toString()) for status in statuses
        ]

    def create(self) -> None:
        """Create the directory and any missing parents."""
        fs, path = self._hadoop
        fs.mkdirs(path)

    def size(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def make_temporary(self, prefix: str) -> Self:
        """Create a randomly named subdirectory that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = folder._hadoop
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Self]:
        """Create a randomly named subdirectory that is deleted when the context exits."""
        folder = self.make_temporary(prefix)
        try:
            yield folder
        finally:
            fs, path = folder._hadoop
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def move_to(self, destination: Self) -> None:
        """Move the directory to ``destination``, which must not already exist."""
        fs, path = self._hadoop
        destination.parent.create()
        if destination.exists() or not fs.rename(path, destination._hadoop[1]):
            raise OSError(f"Could not move {self.path} to {destination.path}")

    @cached_property
    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
