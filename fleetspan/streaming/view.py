"""Base classes for live views, which handle starting, checkpointing and resuming."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetspan.runtime import PARTITIONS_SETTING, get_shuffle_partitions

# State is never evicted, so keep it on disk rather than on the executor heap. Values already set on
# the session take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = Lock()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A query started meanwhile keeps its own copy."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


class LiveView(ABC):
    """A materialized view of a stream, stored in ``folder``, which all executors must share."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the view's streaming plan and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest completed batch."""

    def start(
        self, stream: DataFrame, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is the trigger interval, such as "1 minute". Without it, the query stops once all
        available input is processed.

        ``partitions`` defaults to the session's shuffle partitions. Each partition adds overhead to
        every batch, and a stateful view keeps the partition count from its first run.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_SETTINGS.items()
        }
        settings[PARTITIONS_SETTING] = partitions or get_shuffle_partitions(self.spark)
        with _override_session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream, partitions=partitions).awaitTermination()
        return self.read()


class UpsertView(LiveView):
    """A view that upserts each micro-batch's changes into ``BatchTable`` sinks.

    Spark may replay a batch after a restart. This is idempotent as long as ``store`` reads its
    tables as they were before that batch. Batch numbers start at 1, leaving 0 for an initial load.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only the groups that changed."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write one micro-batch of the output of ``prepare``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.store(batch_df, batch_id + 1)
        )
