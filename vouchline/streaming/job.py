"""Base classes for streaming jobs: step definitions, checkpointing and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.session import changed_settings
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import SOURCE_SCHEMAS
from vouchline.sources.tables import Table

MAX_FILES_PER_BATCH = 1_000

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk rather than on the
# heap, and changelog checkpointing writes only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so jobs hold this lock while overriding it.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamStep:
    """A single streaming query within a job, with its state grouped by one key.

    ``store`` is called with each micro-batch of ``rows`` and its batch ID. It must be idempotent,
    because the same batch is replayed after a failure.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """Incrementally updates a table from the files that arrive in a landing folder.

    The tables in :attr:`streamed` are read from ``<landing>/<table name>``, and any others from
    ``sources``. Checkpoints and all persisted state live under ``folder``, so a job restarted on
    the same folder resumes where it stopped.
    """

    streamed: ClassVar[tuple[str, ...]]

    def __init__(
        self, sources: Sources, folder: Folder, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def steps(self, *streams: DataFrame) -> Iterator[StreamStep]:
        """Yield the steps for the :attr:`streamed` inputs. A step may read an earlier one's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's persisted output."""

    def run(
        self,
        landing: Folder,
        trigger_interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
        settings: Mapping[str, object] | None = None,
    ) -> None:
        """Process all available data or, given a ``trigger_interval``, run until a step terminates.

        ``settings`` apply only to this job's queries.
        """
        streams = [
            self._files(
                landing / name, SOURCE_SCHEMAS[name], maxFilesPerTrigger=max_files
            )
            for name in self.streamed
        ]
        queries: list[StreamingQuery] = []
        try:
            for step in self.steps(*streams):
                queries.append(
                    self._start(
                        step,
                        trigger_interval,
                        {**STATE_STORE_CONFIG, **(settings or {})},
                    )
                )
                if not trigger_interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass
        finally:
            for query in queries:
                query.stop()

    def follow(self, table: Table) -> DataFrame:
        """Stream the loads that an upstream step appends to a table."""
        table.folder.create()
        return self._files(table.folder, table.schema)

    def preload(self, name: str, df: DataFrame) -> DataFrame:
        """Bootstrap a step's keyed state by streaming a static DataFrame in its first micro-batch.

        Later batches look the rows up in state instead of rescanning them. ``df`` is read only on
        the job's first run.
        """
        table = Table(self.folder / name, df.schema)
        table.append_once(df, "preloaded")
        return self.follow(table)

    def _files(self, folder: Folder, schema: StructType, **options) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(folder.path)

    def _start(
        self, step: StreamStep, trigger_interval: str | None, settings: Mapping
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = step.rows.writeStream.outputMode("update").foreachBatch(step.store)
        checkpoint = self.folder / "checkpoints" / step.name
        with _QUERY_START_LOCK, changed_settings(self.spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)
