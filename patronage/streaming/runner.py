"""Base class for exactly-once streaming jobs, and a runner that reads from a landing directory."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.files import HadoopPath
from patronage.sources.schemas import TableSpec
from patronage.sources.scratch import materialize
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_parquet_stream

# State never expires, so keep it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config on startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Maintains the store table ``name`` from the ``inputs`` streams and the ``static`` tables.

    Each micro-batch's writes are committed atomically with the batch counter, so reprocessing a batch after
    a restart is idempotent.
    """

    name: str
    inputs: tuple[TableSpec, ...]
    # Whether ``transform`` aggregates in Spark's state store, in which case a batch holds the updated groups.
    is_stateful = False

    def __init__(self, store: Store, static_tables: Tables) -> None:
        self.store = store
        self.static = static_tables

    def prepare(self) -> None:
        """Create any tables required by the first batch."""

    @abstractmethod
    def transform(self, streams: Tables) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    @property
    def batches_applied(self) -> int:
        return self.store.marks.get(self._mark, 0)

    @property
    def work_folder(self) -> HadoopPath:
        return self.store.root / "_streams" / self.name

    def start(self, streams: Tables, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``; if unset, process available data and stop."""
        checkpoint_dir = self.work_folder / "progress"
        if self.batches_applied and not checkpoint_dir.exists():
            raise RuntimeError(
                f"{checkpoint_dir.uri} is missing, so rows already in {self.name} would count twice"
            )
        if self._mark not in self.store.marks:
            with self.store.commit():
                self.prepare()
                self.store.marks[self._mark] = 0
        writer = (
            self.transform(streams)
            .writeStream.foreachBatch(self._apply_once)
            .outputMode("update" if self.is_stateful else "append")
            .option("checkpointLocation", checkpoint_dir.uri)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _QUERY_START_LOCK, _session_defaults(self.store.spark, _STATE_SETTINGS):
            return writer.start()

    @property
    def _mark(self) -> str:
        return f"{self.name}_batches"

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        num_applied = self.batches_applied
        if batch_id not in (num_applied - 1, num_applied):
            raise RuntimeError(
                f"{self.name} holds {num_applied} batches, but its saved progress is at {batch_id}"
            )
        if self.is_stateful:
            # Evaluating the batch updates the state store, so it must be evaluated fully and exactly once.
            batch = materialize(batch)
        if batch_id == num_applied:
            with self.store.commit():
                self.apply(batch)
                self.store.marks[self._mark] = num_applied + 1


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for any config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def follow(job: StreamJob, landing_dir: str, every: str | None = None) -> None:
    """Run the job on files arriving under ``landing_dir/<table>``, indefinitely if ``every`` is set."""
    spark = job.store.spark

    def open_stream(table: TableSpec) -> DataFrame:
        folder = (HadoopPath(spark, landing_dir) / table.name).make_folder()
        return read_parquet_stream(spark, table, folder.uri, recursiveFileLookup=True)

    job.start(Tables(open_stream), every).awaitTermination()
