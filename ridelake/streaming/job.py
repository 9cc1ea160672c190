"""Base classes for streaming jobs, covering checkpointing and table sinks.

No job sets a watermark: trips can arrive months late and must still count, so state is never
evicted. It is therefore kept on disk in RocksDB, unless the session configures its own state store.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridelake.schemas import TableSpec
from ridelake.sources.tables import Warehouse

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A job that streams into a table and resumes from a checkpoint in the same warehouse."""

    spec: TableSpec

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, or by default process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_dir = self.warehouse.folder / "progress" / self.spec.name
        if not checkpoint_dir.exists() and self.read().inputFiles():
            raise FileNotFoundError(
                f"{self.spec.name} holds batches, but {checkpoint_dir} is gone"
            )
        writer = self.writer(stream_df).trigger(**trigger)
        with _temporary_conf_defaults(stream_df.sparkSession, STATE_STORE_DEFAULTS):
            return writer.start(checkpointLocation=checkpoint_dir.uri)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink. Replaying a batch must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed batch."""


class StreamingAggregation(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table after each batch."""

    key: Sequence[str]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._table = warehouse.keyed_table(self.spec, self.key)

    @abstractmethod
    def summarise(self, raw_df: DataFrame) -> DataFrame:
        """Aggregate a stream of staged rows by ``key``, or by finer keys that ``store`` merges."""

    def store(self, changes_df: DataFrame, batch_no: int) -> None:
        """Upsert the rows of ``summarise`` that changed in this batch."""
        self._table.upsert(changes_df, batch_no)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        update_writer = self.summarise(stream_df).writeStream.outputMode("update")
        return update_writer.foreachBatch(self.store)

    def read(self) -> DataFrame:
        return self._table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while a query starts. The query keeps its own copy."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
