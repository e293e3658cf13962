"""Check each machine's intervals for duplicates, overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, when

from fleetspan.functions.epochs import WEEK, period_index
from fleetspan.functions.frames import preceding_rows_frame
from fleetspan.operators.intervals import is_valid_interval
from fleetspan.operators.sessions import WEEK_KEYS


def compute_interval_gaps(intervals: DataFrame) -> DataFrame:
    """Return each machine's distinct intervals with their row ``count`` and ``lead_seconds``.

    ``lead_seconds`` is an interval's start minus the maximum end of the preceding intervals,
    considering only those of positive length. The sort is partitioned by machine and week, with the
    maximum end of earlier weeks carried forward.
    """
    start = col("start_time")
    end = col("end_time")
    forward_end = when(end > start, end)
    valid_intervals = intervals.filter(is_valid_interval()).withColumn(
        "week", period_index(start, WEEK)
    )

    preceding_weeks = preceding_rows_frame(
        Window.partitionBy("node_id").orderBy("week")
    )
    prior_week_ends = (
        valid_intervals.groupBy(WEEK_KEYS)
        .agg(F.max(forward_end).alias("reach"))
        .select(
            *WEEK_KEYS, F.max("reach").over(preceding_weeks).alias("inherited_reach")
        )
    )
    preceding_intervals = preceding_rows_frame(
        Window.partitionBy(WEEK_KEYS).orderBy(start, end)
    )
    max_prior_end = greatest(
        F.max(forward_end).over(preceding_intervals), "inherited_reach"
    )
    return (
        valid_intervals.groupBy(*WEEK_KEYS, start, end)
        .count()
        .join(prior_week_ends, WEEK_KEYS)
        .withColumn("lead_seconds", when(end > start, start - max_prior_end))
        .select("node_id", start, end, "count", "lead_seconds")
    )


def audit_continuity(intervals: DataFrame) -> DataFrame:
    """Count each machine's duplicate, reversed and empty intervals, and its gaps and overlaps.

    Rows of every state are included, with untruncated times, and are deduplicated on their bounds.
    In time order, a start after the maximum preceding end is a gap, and one before it an overlap.
    """
    start = col("start_time")
    end = col("end_time")
    lead_seconds = col("lead_seconds")
    return (
        compute_interval_gaps(intervals)
        .groupBy("node_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - 1).alias("repeat_count"),
            count_if(end < start).alias("reversed_count"),
            count_if(end == start).alias("empty_count"),
            count_if(lead_seconds > 0).alias("gap_count"),
            count_if(lead_seconds < 0).alias("overlap_count"),
            F.sum(when(lead_seconds > 0, lead_seconds).otherwise(0.0)).alias(
                "gap_seconds"
            ),
        )
    )
