"""Apply incremental corrections to stored tables.

A feed *message* contains the full new content of the trace row identified by its ``seq``. Conflicts
are resolved by last-write-wins on ``logged_at`` and then ``message_id``, regardless of content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    max_by,
    struct,
    when,
    zeroifnull,
)

from fleetspan.operators.intervals import get_active_durations
from fleetspan.stats.groups import AggregateSpec

CONTENT_COLUMNS = ("node_id", "event_type", "start_time", "end_time")


def _recency_key() -> Column:
    return struct("logged_at", "message_id")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each ``seq``."""
    latest = max_by(struct(*messages.drop("seq").columns), _recency_key())
    return (
        messages.groupBy("seq").agg(latest.alias("message")).select("seq", "message.*")
    )


def get_superseding_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest message per ``seq`` if it is strictly newer than any ``stored`` one.

    ``replaces`` contains the content of the stored message, or null if the ``seq`` had none.
    """
    existing = stored.select(
        "seq", _recency_key().alias("held"), struct(*CONTENT_COLUMNS).alias("replaces")
    )
    return (
        get_latest_messages(messages)
        .join(existing, "seq", "left")
        .filter(col("held").isNull() | (_recency_key() > col("held")))
        .drop("held")
    )


def _build_delta_measures() -> dict[str, AggregateSpec]:
    sign = col("sign")
    start = col("start_s")
    end = col("end_s")
    return {
        "count_change": (F.sum, sign),
        "total_change": (F.sum, sign * col("signed_seconds")),
        "active_change": (F.sum, sign * col("active_seconds")),
        "added_start": (F.min, when(sign > 0, start)),
        "added_end": (F.max, when(sign > 0, end)),
        "removed_start": (F.min, when(sign < 0, start)),
        "removed_end": (F.max, when(sign < 0, end)),
        "remaining_start": (F.min, when(sign >= 0, start)),
        "remaining_end": (F.max, when(sign >= 0, end)),
    }


def compute_activity_deltas(signed_rows: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate inserted (``sign`` 1) and deleted (``sign`` -1) trace rows into per-machine deltas.

    Returns one row per machine and value of ``group_cols`` with inserts or deletes. Unchanged rows
    (``sign`` 0) contribute only to the ``remaining`` bounds.
    """
    return (
        get_active_durations(signed_rows)
        .groupBy("node_id", *group_cols)
        .agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in _build_delta_measures().items()
            )
        )
        .filter(coalesce("added_start", "removed_start").isNotNull())
    )


def merge_activity_deltas(deltas: DataFrame) -> DataFrame:
    """Merge the partial results of ``compute_activity_deltas`` into one row per machine."""
    measures = (
        agg_fn(name).alias(name)
        for name, (agg_fn, _) in _build_delta_measures().items()
    )
    return deltas.groupBy("node_id").agg(*measures)


def apply_activity_deltas(previous: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated sums and bounds of the machines in ``deltas``.

    Sums can always be updated incrementally, but a bound cannot once the row that set it is
    deleted. Such machines have ``lost_bound`` set, and their bounds must be recomputed.
    """
    start = col("start_epoch")
    end = col("end_epoch")
    count = zeroifnull("interval_count") + col("count_change")
    is_start_valid = (col("added_start") <= start) | ~start.eqNullSafe(
        col("removed_start")
    )
    is_end_valid = (col("added_end") >= end) | ~end.eqNullSafe(col("removed_end"))
    return deltas.join(previous, "node_id", "left").select(
        "node_id",
        count.alias("interval_count"),
        (zeroifnull("active_seconds") + col("active_change")).alias("active_seconds"),
        least(start, "added_start").alias("start_epoch"),
        greatest(end, "added_end").alias("end_epoch"),
        when(is_start_valid & is_end_valid, False)
        .otherwise(count > 0)
        .alias("lost_bound"),
    )
