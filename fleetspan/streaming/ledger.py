"""A stored trace and its per-machine activity, updated incrementally from batches of feed messages.

Used by both the streaming views and the scheduled merge jobs. The trace is range-partitioned by
``seq``. A batch scans the affected partitions once, and its writes are proportional to its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetspan.functions.rows import explode_records
from fleetspan.operators.activity import compute_machine_activity, with_span
from fleetspan.operators.corrections import (
    CONTENT_COLUMNS,
    compute_activity_deltas,
    apply_activity_deltas,
    merge_activity_deltas,
    get_superseding_messages,
)
from fleetspan.operators.intervals import get_active_durations
from fleetspan.runtime import MAX_BROADCAST_ROWS, materialize, scratch_scope
from fleetspan.sources.batch_table import (
    BatchTable,
    hash_partition_expr,
    range_partition_expr,
)
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.stats.salting import find_skewed_keys, salted_join

# Part of the on-disk layout: changing it makes existing stored traces unreadable.
SEQS_PER_RANGE = 1 << 20

_ROW_COLUMNS = ["seq", *CONTENT_COLUMNS]
_ACTIVITY_COLUMNS = [
    "node_id",
    "interval_count",
    "active_seconds",
    "start_epoch",
    "end_epoch",
]
_RANGE_KEYS = ["node_id", "seq_range"]
_WINNER_SCHEMA = (
    f"{FEED_SCHEMA}, won_in bigint, "
    "replaces struct<node_id bigint, event_type string, start_time double, end_time double>"
)


def seq_range() -> Column:
    """Return the ``seq`` range partition of a trace row or message."""
    return range_partition_expr("seq", SEQS_PER_RANGE)


def join_seq_markers(
    df: DataFrame, markers_df: DataFrame, skewed_keys_df: DataFrame
) -> DataFrame:
    """Left join ``df`` to ``markers_df``, which must be unique on ``seq``. ``df`` is read once.

    A small ``markers_df`` is broadcast to avoid shuffling ``df``. Otherwise the skewed keys are
    salted. ``df`` must be a file scan: identical rows are distinguished by their input split,
    which a retried task then reads again unchanged.
    """
    if markers_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(markers_df), "seq", "left")
    salt_hash = xxhash64(*CONTENT_COLUMNS, spark_partition_id())
    return salted_join(df, markers_df, skewed_keys_df, salt_hash, "left")


class CorrectedTrace:
    """A stored trace, empty until loaded, overlaid with the latest message for each ``seq``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._stored, self._winners = (
            BatchTable(spark, f"{folder}/{name}", schema, ["seq"], seq_range())
            for name, schema in (
                ("stored", INTERVAL_SCHEMA),
                ("corrections", _WINNER_SCHEMA),
            )
        )
        self._crowded = BatchTable(
            spark, f"{folder}/crowded", "seq bigint, salts bigint", ["seq"]
        )

    def load(self, intervals_df: DataFrame) -> DataFrame:
        """Write a range-partitioned copy of ``intervals_df`` and return it.

        The copy is immutable, so its skewed ``seq`` values are computed once for all batches.
        """
        self._stored.replace(intervals_df, batch=0)
        stored_df = self._stored.read()
        self._crowded.replace(find_skewed_keys(stored_df, "seq"), batch=0)
        return stored_df

    def apply(self, messages_df: DataFrame, batch: int) -> list[int]:
        """Upsert the superseding messages, and return the partitions that the batch affects.

        Older messages and redeliveries are ignored.
        """
        partitions = self._winners.partitions_of(messages_df)
        existing_df = self._winners.read_partitions(
            partitions, batch, messages_df.select("seq").distinct()
        )
        latest_df = get_superseding_messages(messages_df, existing_df).withColumn(
            "won_in", lit(batch)
        )
        self._winners.upsert(latest_df, batch)
        return partitions

    def signed_messages(self, batch: int) -> DataFrame:
        """Return the messages that an applied batch added (``sign`` 1) and superseded (-1)."""
        replaces = col("replaces")
        added = {name: col(name) for name in CONTENT_COLUMNS}
        removed = {name: replaces[name] for name in CONTENT_COLUMNS}
        records = [
            {**added, "sign": 1},
            {**removed, "sign": when(replaces.isNotNull(), -1)},
        ]
        return (
            self._winners.written_in(batch)
            .select("seq", explode_records(records))
            .dropna(subset="sign")
        )

    def signed_rows(self, partitions: list[int], batch: int) -> DataFrame:
        """Return ``signed_messages``, newly replaced stored rows (-1) and unchanged rows (0).

        The first message applied for a ``seq`` replaces all stored rows with that ``seq``.
        """
        latest_df = self._winners.read_partitions(partitions, before=batch + 1)
        is_new = col("won_in").eqNullSafe(batch)
        markers_df = latest_df.select(
            "seq", (is_new & col("replaces").isNull()).alias("leaves_now")
        )
        sign = when(col("leaves_now").isNull(), 0).when(col("leaves_now"), -1)
        stored_df = join_seq_markers(
            self._stored.read_partitions(partitions), markers_df, self._crowded.read()
        )
        return (
            self.signed_messages(batch)
            .union(stored_df.filter(sign.isNotNull()).select(*_ROW_COLUMNS, sign))
            .union(latest_df.filter(~is_new).select(*_ROW_COLUMNS, lit(0)))
        )


def _bounds_by_seq_range(df: DataFrame) -> DataFrame:
    return (
        get_active_durations(df)
        .groupBy("node_id", seq_range().alias("seq_range"))
        .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"))
    )


class ActivityLedger:
    """Per-machine totals and time bounds over a ``CorrectedTrace``. Batch 0 is the stored trace.

    Added rows extend a machine's bounds. The bounds are recomputed only when a correction removes
    its first or last row, using a table of bounds per machine and ``seq`` range. The same scan that
    finds the replaced rows also refreshes that table for the machines and ranges that changed.
    """

    def __init__(self, stored_df: DataFrame, folder: str) -> None:
        def create_table(name: str, columns: list[str], keys: list[str]) -> BatchTable:
            schema = ", ".join(f"{column} bigint" for column in columns)
            return BatchTable(
                self._spark,
                f"{folder}/{name}",
                schema,
                keys,
                hash_partition_expr("node_id"),
            )

        self._spark = stored_df.sparkSession
        self._stored = stored_df
        self._trace = CorrectedTrace(self._spark, folder)
        self._bounds = create_table(
            "bounds", [*_RANGE_KEYS, "start_s", "end_s"], _RANGE_KEYS
        )
        self._table = create_table("activity", _ACTIVITY_COLUMNS, ["node_id"])

    def load(self) -> DataFrame:
        """Copy and aggregate the stored trace, and return the activity of all its machines.

        Every batch scans the copy, so it holds only valid active rows. Other rows do not contribute
        to the aggregates, whether or not they are later replaced.
        """
        active_df = self._trace.load(get_active_durations(self._stored))
        self._bounds.replace(_bounds_by_seq_range(active_df), batch=0)
        return self._commit(compute_machine_activity(active_df), batch=0)

    def apply(self, messages_df: DataFrame, batch: int) -> DataFrame:
        """Apply a batch, and return the updated activity of the affected machines.

        Machines with no remaining rows are included, with null metrics.
        """
        partitions = self._trace.apply(messages_df, batch)
        with scratch_scope(self._spark):
            signed_df = self._trace.signed_rows(partitions, batch)
            deltas_df = materialize(
                compute_activity_deltas(signed_df, seq_range().alias("seq_range"))
            )
            bounds = {"start_s": col("remaining_start"), "end_s": col("remaining_end")}
            self._bounds.upsert(
                deltas_df.withColumns(bounds), batch, col("start_s").isNull()
            )

            previous_df = self._table.read(batch, keys=deltas_df)
            adjusted_df = materialize(
                apply_activity_deltas(previous_df, merge_activity_deltas(deltas_df))
            )
            recomputed_bounds_df = (
                self._bounds.read(batch + 1, keys=adjusted_df.filter("lost_bound"))
                .groupBy("node_id")
                .agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"))
            )
            activity_df = adjusted_df.join(
                recomputed_bounds_df, "node_id", "left"
            ).withColumns(
                {
                    "start_epoch": coalesce("start_s", "start_epoch"),
                    "end_epoch": coalesce("end_s", "end_epoch"),
                }
            )
            return self._commit(activity_df, batch)

    def _commit(self, activity_df: DataFrame, batch: int) -> DataFrame:
        has_rows = col("interval_count") > 0
        self._table.upsert(activity_df, batch, remove=~has_rows)
        metrics = {name: when(has_rows, col(name)) for name in _ACTIVITY_COLUMNS[2:]}
        return with_span(self._table.written_in(batch).withColumns(metrics))
