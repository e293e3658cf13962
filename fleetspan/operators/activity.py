"""Per-machine totals and availability profiles.

Intervals are not deduplicated or merged, so duplicates and overlaps are double-counted. All metrics
are partially aggregated before the shuffle, so a machine with a large share of the rows does not
cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetspan.functions.epochs import DAY
from fleetspan.functions.numbers import rounded_ratio
from fleetspan.operators.intervals import (
    get_active_durations,
    build_duration_columns,
    is_active,
    is_valid_interval,
)


def _aggregate_activity(durations: DataFrame) -> DataFrame:
    activity = durations.groupBy("node_id").agg(
        count("start_s").alias("interval_count"),
        count_if(col("signed_seconds") < 0).alias("reversed_count"),
        F.sum("signed_seconds").alias("total_seconds"),
        F.sum("active_seconds").alias("active_seconds"),
        F.min("start_s").alias("start_epoch"),
        F.max("end_s").alias("end_epoch"),
    )
    return with_span(activity)


def compute_machine_activity(intervals: DataFrame) -> DataFrame:
    """Aggregate totals and time bounds per machine with a valid active interval. Supports streaming.

    A reversed interval subtracts from ``total_seconds``, adds nothing to ``active_seconds`` and
    still affects the bounds. Metrics that the caller does not select are pruned from the plan.
    """
    return _aggregate_activity(get_active_durations(intervals))


def compute_all_machine_activity(intervals: DataFrame) -> DataFrame:
    """Like ``compute_machine_activity``, with null metrics for machines with no valid active interval."""
    is_valid_active = is_active() & is_valid_interval()
    masked_columns = {
        name: when(is_valid_active, value)
        for name, value in build_duration_columns().items()
    }
    return _aggregate_activity(
        intervals.filter(col("node_id").isNotNull()).withColumns(masked_columns)
    )


def with_span(df: DataFrame) -> DataFrame:
    """Add ``span_seconds``, the time from the first start to the last end, including idle time."""
    return df.withColumn("span_seconds", col("end_epoch") - col("start_epoch"))


def compute_total_active_time(intervals: DataFrame) -> DataFrame:
    """Return each machine's signed total of active seconds, including zero and negative totals."""
    return compute_machine_activity(intervals).select("node_id", "total_seconds")


def filter_positive_span(activity: DataFrame) -> DataFrame:
    """Keep machines with a positive span, which is required to compute a daily average."""
    return activity.filter(col("span_seconds") > 0)


def to_profiles(activity: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the profile of every machine with a positive span, plus any ``extra_columns``.

    Hours are rounded to 4 decimals and days to 2, matching the CSV format, so statistics are the
    same with or without a round trip through a file.
    """
    active_seconds = col("active_seconds")
    span_seconds = col("span_seconds")
    return filter_positive_span(activity).select(
        "node_id",
        rounded_ratio(active_seconds, span_seconds, places=4, factor=24).alias(
            "avg_hours_per_day"
        ),
        rounded_ratio(span_seconds, DAY, places=2).alias("active_span_days"),
        "start_epoch",
        "end_epoch",
        *extra_columns,
    )


def build_availability_profiles(intervals: DataFrame) -> DataFrame:
    """Compute each machine's active hours per day, span and bounds. Overlaps can push hours above 24."""
    return to_profiles(compute_machine_activity(intervals))
