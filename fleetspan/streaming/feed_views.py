"""Live views over the feed, whose messages can be redelivered, late or superseded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from fleetspan.functions.epochs import DAY, HOUR
from fleetspan.operators.corrections import compute_activity_deltas
from fleetspan.operators.intervals import (
    ACTIVE_STATE,
    get_active_durations,
    has_valid_times,
    is_valid_interval,
)
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.runtime import cached, materialize, scratch_scope, create_local_df
from fleetspan.sources import files
from fleetspan.sources.batch_table import BatchTable, hash_partition_expr
from fleetspan.sources.tables import FEED_SCHEMA
from fleetspan.streaming.ledger import ActivityLedger, CorrectedTrace
from fleetspan.streaming.view import LiveView, UpsertView


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since the shuffle sends all copies of a message to one task."""
    for batch in batches:
        _, first_indices = np.unique(batch["message_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def _create_machine_table(spark: SparkSession, path: str, *columns: str) -> BatchTable:
    schema = ", ".join(["node_id bigint", *columns])
    return BatchTable(spark, path, schema, ["node_id"], hash_partition_expr("node_id"))


class FeedIngest(LiveView):
    """Exactly-once ingestion: valid messages go to the landing table, the rest to quarantine.

    The two tables are partitions of one file sink, so a batch commits to both atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = (
            when(col("node_id").isNull(), "no_machine")
            .when(col("event_type").isNull(), "no_state")
            .when(has_valid_times(), "accepted")
            .otherwise("bad_time")
        )
        target_table = when(col("status") == "accepted", "landing").otherwise(
            "quarantine"
        )
        return (
            stream.mapInArrow(_deduplicate_before_shuffle, stream.schema)
            .dropDuplicates(["message_id"])
            .withColumn("status", status)
            .withColumn("table", target_table)
            .writeStream.format("parquet")
            .partitionBy("table")
            .option("path", f"{self.folder}/messages")
        )

    def landing(self) -> DataFrame:
        """Return the accepted messages."""
        return self._table("landing")

    def quarantine(self) -> DataFrame:
        """Return the rejected messages, with the rejection reason in ``status``."""
        return self._table("quarantine")

    def read(self) -> DataFrame:
        messages_df = self.landing().union(self.quarantine())
        leading_columns = ["message_id", "status"]
        return messages_df.select(
            *leading_columns, *messages_df.drop(*leading_columns).columns
        )

    def _table(self, name: str) -> DataFrame:
        path = f"{self.folder}/messages"
        schema = f"{FEED_SCHEMA}, status string"
        if not files.exists(self.spark, f"{path}/table={name}"):
            return create_local_df(self.spark, [], schema)
        # Only a read of the sink root uses its metadata log, which excludes uncommitted files.
        messages_df = self.spark.read.schema(f"{schema}, table string").parquet(path)
        return messages_df.filter(col("table") == name).drop("table")


class CorrectedTotals(UpsertView):
    """Signed active seconds per machine, summed over the latest message for each ``seq``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._trace = CorrectedTrace(spark, folder)
        columns = "interval_count bigint, total_seconds bigint"
        self._totals = _create_machine_table(spark, f"{folder}/totals", columns)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            self._trace.apply(batch_df, batch)
        with scratch_scope(self.spark):
            deltas_df = materialize(
                compute_activity_deltas(self._trace.signed_messages(batch))
            )
            previous_df = self._totals.read(before=batch, keys=deltas_df)
            totals_df = deltas_df.join(previous_df, "node_id", "left").withColumns(
                {
                    "interval_count": zeroifnull("interval_count")
                    + col("count_change"),
                    "total_seconds": zeroifnull("total_seconds") + col("total_change"),
                }
            )
            self._totals.upsert(totals_df, batch, remove=col("interval_count") == 0)

    def read(self) -> DataFrame:
        return self._totals.read()


class QualificationChanges(UpsertView):
    """Machines that have ``gained`` or ``lost`` qualification relative to the stored trace."""

    def __init__(
        self, stored_df: DataFrame, folder: str, rule: QualificationRule = DEFAULT_RULE
    ) -> None:
        super().__init__(stored_df.sparkSession, folder)
        self._rule = rule
        self._ledger = ActivityLedger(stored_df, folder)
        self._baseline = _create_machine_table(self.spark, f"{folder}/baseline")
        schema = "node_id bigint, direction string, active_seconds bigint, span_seconds bigint"
        self._changes = BatchTable(self.spark, f"{folder}/changes", schema, ["node_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if self._baseline.next_batch() == 0:
            self._baseline.replace(
                self._ledger.load().filter(self._rule.is_met()), batch=0
            )
        return super().writer(stream)

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            activity_df = self._ledger.apply(batch_df, batch)
        baseline_df = self._baseline.read(keys=activity_df).withColumn(
            "was_qualified", lit(True)
        )
        is_qualified = coalesce(self._rule.is_met(), lit(False))
        direction = when(is_qualified, "gained").otherwise("lost")
        affected_df = activity_df.join(baseline_df, "node_id", "left").withColumn(
            "direction", direction
        )
        is_unchanged = is_qualified == col("was_qualified").isNotNull()
        self._changes.upsert(affected_df, batch, remove=is_unchanged)

    def read(self) -> DataFrame:
        return self._changes.read()


class FlappingAlerts(UpsertView):
    """Sliding windows in which a machine started up at least ``min_startups`` times.

    Startups are counted as distinct start seconds, so redeliveries and interim reports are not
    double-counted, and a window's state holds at most one value per second.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_startups: int = 4,
        window_seconds: int = HOUR,
        slide_seconds: int = HOUR // 4,
    ) -> None:
        super().__init__(spark, folder)
        self._min_startups = min_startups
        self._durations = f"{window_seconds} seconds", f"{slide_seconds} seconds"
        self._alerts = BatchTable(
            spark,
            f"{folder}/alerts",
            "node_id bigint, window_epoch bigint, startups bigint, "
            "first_start bigint, last_start bigint",
            ["node_id", "window_epoch"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            get_active_durations(stream)
            .groupBy("node_id", window(timestamp_seconds("start_s"), *self._durations))
            .agg(collect_set("start_s").alias("starts"))
            .filter(size("starts") >= self._min_startups)
            .select(
                "node_id",
                unix_seconds("window.start").alias("window_epoch"),
                size("starts").alias("startups"),
                array_min("starts").alias("first_start"),
                array_max("starts").alias("last_start"),
            )
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._alerts.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class StatusBoard(UpsertView):
    """Each machine's last reported state, and whether it has stopped reporting.

    ``is_silent`` is measured against the latest message in the whole feed. It can change without a
    new message for the machine, so it is computed at read time rather than stored.
    """

    def __init__(self, spark: SparkSession, folder: str, silent_days: int = 7) -> None:
        super().__init__(spark, folder)
        self._silent_days = silent_days
        self._status = BatchTable(
            spark,
            f"{folder}/status",
            "node_id bigint, message_id bigint, is_active boolean, "
            "start_time double, end_time double, last_heard timestamp",
            ["node_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_active = col("event_type").eqNullSafe(ACTIVE_STATE).alias("is_active")
        report = struct("end_time", "logged_at", "message_id", "start_time", is_active)
        # Invalid messages still advance the feed's latest timestamp, in one row with null node_id.
        return (
            stream.groupBy(when(is_valid_interval(), col("node_id")).alias("node_id"))
            .agg(F.max(report).alias("latest"), F.max("logged_at").alias("last_heard"))
            .select("node_id", "latest.*", "last_heard")
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self._status.upsert(batch_df, batch)

    def read(self) -> DataFrame:
        status_df = self._status.read()
        last_heard_micros = unix_micros("last_heard")
        elapsed_micros = (
            status_df.agg(F.max(last_heard_micros)).scalar() - last_heard_micros
        )
        is_silent = elapsed_micros > self._silent_days * DAY * 1_000_000
        return status_df.filter(col("node_id").isNotNull()).withColumn(
            "is_silent", is_silent
        )
