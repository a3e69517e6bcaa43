"""Tables stored as plain Parquet folders, partitioned by the ``load`` that wrote the rows.

Spark's built-in save modes are not safe for tables that determine payouts. ``overwrite`` deletes
the old rows before the new ones exist, ``append`` can publish a crashed job's partial output, and
neither allows validation first. Rows are therefore staged outside the table and published with an
atomic rename. Any Parquet reader sees exactly the published rows.

A table requires a file system with atomic folder renames, and a single writer job at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vouchline.sources.folders import Folder
from vouchline.sources.schemas import conform_to_schema, empty_dataframe

_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class Table:
    """A table with a declared schema. Its working folders are siblings prefixed with ``_``."""

    folder: Folder
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        with _PUBLISH_LOCK:
            return self._is_in_place()

    def has_load(self, load_name: str) -> bool:
        """Return whether the table contains a load with this name."""
        return (self.folder / f"load={load_name}").exists()

    def loads(self) -> list[str]:
        """List the names of the table's loads."""
        return [
            partition.name.removeprefix("load=")
            for partition in self.folder.matching("load=*")
        ]

    def read(self, *load_names: str) -> DataFrame:
        """Read the given loads, or the current snapshot of the table if none are given."""
        spark = self.folder.spark
        if not self.exists():
            return empty_dataframe(spark, self.schema)
        paths = [(self.folder / f"load={name}").path for name in load_names] or [
            self.folder.path
        ]
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""
        with self.staged(df) as load:
            self.publish(load)

    def append_once(self, df: DataFrame, load_name: str) -> DataFrame:
        """Append ``df`` as the named load unless it already exists, and return that load's rows."""
        if not self.has_load(load_name):
            with self.staged(df, load_name) as load:
                self.publish(load)
        return self.read(load_name)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``. Appends are unsupported after using ``partition_by``."""
        with self.staged(df, partition_by=partition_by) as load:
            self.publish(load, replacing=True)

    @contextmanager
    def staged(
        self,
        df: DataFrame,
        load_name: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> Iterator["Load"]:
        """Write a load to a staging folder and yield it. It is discarded on exit unless published."""
        load_name = load_name or _generate_unique_name()
        with (self.folder.parent / "_staging").temporary(
            self.folder.name
        ) as staging_folder:
            staging_table = Table(staging_folder / self.folder.name, self.schema)
            writer = conform_to_schema(df, self.schema).write.partitionBy(*partition_by)
            writer.parquet((staging_table.folder / f"load={load_name}").path)
            yield Load(load_name, staging_table)

    def publish(self, load: "Load", replacing: bool = False) -> None:
        """Move a staged load into the table, appending to or replacing the existing rows.

        Replaced files are archived in the ``_retired`` folder.
        """
        with _PUBLISH_LOCK:
            if not self._is_in_place():
                load.table.folder.move_to(self.folder)
            elif not replacing:
                partition = f"load={load.name}"
                (load.table.folder / partition).move_to(self.folder / partition)
            else:
                if self._successor.exists():
                    self._retire(self._successor)
                load.table.folder.move_to(self._successor)
                self._retire(self.folder)
                self._successor.move_to(self.folder)

    @property
    def _successor(self) -> Folder:
        return self.folder.parent / "_next" / self.folder.name

    def _is_in_place(self) -> bool:
        """Complete any replacement interrupted between renames; return whether the table exists."""
        if self.folder.exists():
            return True
        if was_interrupted := self._successor.exists():
            self._successor.move_to(self.folder)
        return was_interrupted

    def _retire(self, version: Folder) -> None:
        version.move_to(
            self.folder.parent
            / "_retired"
            / f"{self.folder.name}-{_generate_unique_name()}"
        )


@dataclass(frozen=True)
class Load:
    """A staged, unpublished set of rows. ``table`` is the staging table holding only those rows."""

    name: str
    table: Table


def list_stale_folders(root: Folder) -> list[str]:
    """List retired table versions and orphaned staging folders under a warehouse or stream root.

    A storage retention policy may delete them as long as no job is running under that root.
    """
    patterns = (
        f"{prefix}{work_dir}/*"
        for prefix in ("", "*/")
        for work_dir in ("_retired", "_staging")
    )
    return [folder.path for pattern in patterns for folder in root.matching(pattern)]


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
