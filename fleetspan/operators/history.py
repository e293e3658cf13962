"""Version history (SCD Type 2) of trace rows, for reproducing earlier results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    row_number,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    epoch_day_to_date,
    period_index,
    overlapping_periods,
    seconds_in_period,
)
from fleetspan.functions.frames import preceding_rows_frame
from fleetspan.functions.rows import explode_records
from fleetspan.operators.corrections import CONTENT_COLUMNS
from fleetspan.operators.intervals import get_active_durations
from fleetspan.stats.groups import with_group_aggregates

HISTORY_COLUMNS = [
    "seq",
    "version_no",
    "message_id",
    "valid_from",
    "valid_to",
    *CONTENT_COLUMNS,
]
WAIT_HOURS = (0, 1, 6, 24, 168, 720)


def _number_message_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate and number messages, partitioning by hour to avoid skew on a hot ``seq``."""
    partition_keys = ["seq", "hour"]
    messages = feed.dropDuplicates(["message_id"]).withColumns(
        {
            "valid_from": col("logged_at"),
            "hour": period_index(unix_seconds("logged_at"), HOUR),
        }
    )
    seq_window = Window.partitionBy("seq").orderBy("hour")
    hourly_offsets = messages.groupBy(partition_keys).agg(
        zeroifnull(F.sum(count("*")).over(preceding_rows_frame(seq_window))).alias(
            "earlier_versions"
        ),
        lead(F.min("valid_from")).over(seq_window).alias("next_hour_from"),
    )
    hour_window = Window.partitionBy(partition_keys).orderBy("valid_from", "message_id")
    return messages.join(hourly_offsets, partition_keys).withColumns(
        {
            "version_no": col("earlier_versions") + row_number().over(hour_window),
            "valid_to": coalesce(
                lead("valid_from").over(hour_window), "next_hour_from"
            ),
        }
    )


def build_version_history(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Build each ``seq``'s history: stored rows are version 0, deduplicated messages 1 and up.

    A version is valid over [``valid_from``, ``valid_to``). A null bound means unbounded.
    """
    originals = stored.withColumns(
        {"version_no": lit(0), "content": xxhash64(*CONTENT_COLUMNS)}
    )
    combined = originals.unionByName(
        feed.select("seq", "logged_at"), allowMissingColumns=True
    )
    with_valid_to = with_group_aggregates(
        combined, ["seq"], "content", valid_to=(F.min, col("logged_at"))
    )
    versions = with_valid_to.filter(col("version_no") == 0).unionByName(
        _number_message_versions(feed), True
    )
    return versions.select(HISTORY_COLUMNS)


def get_trace_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the trace at ``as_of``."""
    is_effective = col("valid_from").isNull() | (col("valid_from") <= as_of)
    is_unexpired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter(is_effective & is_unexpired).select("seq", *CONTENT_COLUMNS)


def compute_daily_convergence(
    history: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Compare each date's final active seconds with those known ``wait_hours`` after it ended.

    ``known_seconds`` is the total at that cutoff, of which ``replaced_seconds`` came from rows later
    superseded, even if by identical content. ``late_seconds`` is the part of ``final_seconds`` not
    yet logged. Duplicates and overlaps are not merged, and a date is included if any version of any
    row was active on it. Partial aggregation means each task shuffles only one row per date.
    """
    start = col("start_s")
    end = col("end_s")
    day = col("day")
    is_final = col("valid_to").isNull()

    def sum_seconds_if(condition: Column) -> Column:
        return F.sum(when(condition, col("seconds")).otherwise(0))

    def build_wait_aggregates(hours: int) -> dict:
        cutoff = timestamp_seconds((day + 1) * DAY + hours * HOUR)
        is_late = coalesce(col("valid_from") > cutoff, lit(False))
        return {
            "wait_hours": hours,
            "replaced_seconds": sum_seconds_if(~is_late & (col("valid_to") > cutoff)),
            "late_seconds": sum_seconds_if(is_late & is_final),
            "final_seconds": sum_seconds_if(is_final),
        }

    known_seconds = col("final_seconds") - col("late_seconds") + col("replaced_seconds")
    return (
        get_active_durations(history)
        .filter(end > start)
        .withColumn("day", explode(overlapping_periods(start, end, DAY)))
        .withColumn("seconds", seconds_in_period(start, end, day, DAY))
        .groupBy("day")
        .agg(explode_records(map(build_wait_aggregates, wait_hours)))
        .select(
            epoch_day_to_date(day).alias("activity_date"),
            "wait_hours",
            known_seconds.alias("known_seconds"),
            "replaced_seconds",
            "late_seconds",
            "final_seconds",
        )
    )
