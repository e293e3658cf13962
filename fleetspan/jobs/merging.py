"""Tables that scheduled runs update incrementally. Inputs are never modified.

An interrupted run leaves the previous table readable, and reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from fleetspan.functions.epochs import month_bounds, epoch_to_month_start
from fleetspan.operators.activity import to_profiles
from fleetspan.operators.corrections import get_superseding_messages
from fleetspan.runtime import materialize, scratch_scope
from fleetspan.sources import files
from fleetspan.sources.batch_table import (
    BatchTable,
    PartitionOverwriteTable,
    hash_partition_expr,
)
from fleetspan.sources.tables import INTERVAL_SCHEMA, PROFILE_COLUMNS, PROFILE_SCHEMA
from fleetspan.stats.salting import find_skewed_keys
from fleetspan.streaming.ledger import ActivityLedger, seq_range, join_seq_markers


def _initialize_table(table: BatchTable, df: DataFrame, *null_columns: str) -> None:
    if table.next_batch():
        raise FileExistsError(f"{table.path} already holds a table")
    table.replace(df.withColumns(dict.fromkeys(null_columns, lit(None))), batch=0)


class TraceStore:
    """A trace table that feed messages are upserted into, rewriting only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{INTERVAL_SCHEMA}, message_id bigint, logged_at timestamp"
        self.table = PartitionOverwriteTable(spark, path, schema, ["seq"], seq_range())

    @classmethod
    def create(cls, intervals: DataFrame, path: str) -> TraceStore:
        """Create a store initialized with a copy of ``intervals``."""
        store = cls(intervals.sparkSession, path)
        _initialize_table(store.table, intervals, "message_id", "logged_at")
        return store

    def merge(self, messages: DataFrame) -> None:
        """Merge a batch of messages. Batches can arrive out of order and can be replayed."""
        table = self.table
        with scratch_scope(messages.sparkSession):
            applied_messages = table.read_partitions(
                table.partitions_of(messages)
            ).dropna(subset="message_id")
            updates = materialize(
                get_superseding_messages(messages, applied_messages).select(
                    applied_messages.columns
                )
            )
            markers = updates.select("seq", lit(True).alias("is_replaced"))
            target_df = table.read_partitions(table.partitions_of(updates))
            flagged_df = join_seq_markers(
                target_df, markers, find_skewed_keys(target_df, "seq")
            )
            merged_df = (
                flagged_df.filter("is_replaced IS NULL")
                .select(applied_messages.columns)
                .union(updates)
            )
            table.upsert(merged_df, table.next_batch())

    def read(self) -> DataFrame:
        """Return the merged trace, with the source ``message_id`` of each added or corrected row."""
        return self.table.read().drop("logged_at")


class ProfileStore:
    """The latest profile of every machine ever profiled. A merge writes only its input machines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{PROFILE_SCHEMA}, merge_no bigint, was_known boolean"
        self.table = BatchTable(
            spark, path, schema, ["node_id"], hash_partition_expr("node_id")
        )

    @classmethod
    def create(cls, profiles: DataFrame, path: str) -> ProfileStore:
        """Create a store initialized with a copy of ``profiles``, which has one row per machine."""
        store = cls(profiles.sparkSession, path)
        _initialize_table(store.table, profiles, "merge_no", "was_known")
        return store

    def merge(self, profiles: DataFrame) -> None:
        """Upsert ``profiles`` by machine, replacing existing rows in full."""
        with scratch_scope(profiles.sparkSession):
            updates = materialize(profiles.select(PROFILE_COLUMNS))
            batch = self.table.next_batch()
            existing_keys = self.table.read(keys=updates).select(
                "node_id", lit(True).alias("was_known")
            )
            upsert_df = updates.join(existing_keys, "node_id", "left").withColumn(
                "merge_no", lit(batch)
            )
            self.table.upsert(upsert_df, batch)

    def read(self) -> DataFrame:
        """Return profiles with the last merge's ``outcome``: ``inserted``, ``updated`` or ``kept``."""
        next_batch = self.table.next_batch()
        change_type = when(col("was_known"), "updated").otherwise("inserted")
        outcome = when(col("merge_no") == next_batch - 1, change_type).otherwise("kept")
        return self.table.read(next_batch).select(
            *PROFILE_COLUMNS, outcome.alias("outcome")
        )


class IncrementalProfiles:
    """The profiles of a stored trace, refreshed incrementally from the feed in monthly batches."""

    def __init__(self, stored_trace: DataFrame, path: str) -> None:
        self._spark = stored_trace.sparkSession
        self._folder = path
        self._ledger = ActivityLedger(stored_trace, path)
        self._profiles = BatchTable(
            self._spark, f"{path}/profiles", PROFILE_SCHEMA, ["node_id"]
        )

    def refresh(self, feed: DataFrame) -> None:
        """Apply the feed by UTC month of ``logged_at``, skipping months already applied unchanged.

        Each applied month gets a marker file named with an order-independent checksum of its
        messages' full content.
        """
        self._load_once()
        logged_at = col("logged_at")
        row_hash = xxhash64(*sorted(feed.columns)).cast("decimal(20)")
        monthly_stats = feed.groupBy(epoch_to_month_start(unix_seconds(logged_at))).agg(
            count("*"), F.sum(row_hash)
        )
        for month, row_count, checksum in sorted(monthly_stats.collect()):
            marker_path = f"{self._folder}/applied/{month:%Y-%m}-{row_count}-{int(checksum) % 2**64:016x}"
            if not files.exists(self._spark, marker_path):
                start, end = map(timestamp_seconds, month_bounds(lit(month)))
                self.apply(feed.filter((logged_at >= start) & (logged_at < end)))
                files.write_text(self._spark, marker_path)

    def apply(self, messages: DataFrame) -> None:
        """Insert, update and delete the profiles affected by one batch of messages."""
        self._load_once()
        # Profiles are written last, so an interrupted batch is retried with the same batch number.
        batch = self._profiles.next_batch()
        self._publish(self._ledger.apply(messages, batch), batch)

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return self._profiles.read()

    def _load_once(self) -> None:
        if self._profiles.next_batch() == 0:
            self._publish(self._ledger.load(), batch=0)

    def _publish(self, activity: DataFrame, batch: int) -> None:
        deleted_keys = activity.filter(zeroifnull("span_seconds") <= 0).select(
            "node_id"
        )
        changes = to_profiles(activity).unionByName(
            deleted_keys, allowMissingColumns=True
        )
        self._profiles.upsert(changes, batch, remove=col("start_epoch").isNull())
