"""Sessionization: merge each machine's duplicate, overlapping or adjacent active ranges.

Merging requires ranges in time order, and partitioning by machine alone would skew a flapping
machine onto one task. The data is therefore partitioned by machine *and week*, and ranges that start
in the same second are pre-aggregated before the sort. This caps each sorted group at one row per
second of the week. Both steps hold a task's rows in memory, so their partition counts scale with
the input size.

The result is *pieces*: sessions split at week boundaries, with flags for whether they contain the
session's actual start and end. Weeks are aligned to 1970-01-01, so hours and days never cross a week
boundary and most analyses can use the pieces directly. ``merge_session_pieces`` rebuilds complete
sessions for the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    least,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from fleetspan.functions.epochs import WEEK, period_index, seconds_in_period
from fleetspan.functions.frames import preceding_rows_frame, rows_so_far
from fleetspan.operators.activity import with_span
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.runtime import repartition_by_input_size

WEEK_KEYS = ["node_id", "week"]

# Salting spreads ranges with the same start across up to this many tasks.
_NUM_SALT_BUCKETS = 32
# Pre-aggregation neither sorts nor expands rows, so a task can take four times as many as a merge task.
_PREAGGREGATION_WEIGHT = 0.25


def _week_bounds() -> tuple[Column, Column]:
    return col("week") * WEEK, (col("week") + 1) * WEEK


def split_by_week(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per week that it overlaps or is adjacent to.

    Each row extends up to one second past either week boundary, so a session that continues into
    an adjacent week can be detected locally. ``row_count`` is 1 in the week where the range starts.
    """
    start, end = col("start_s"), col("end_s")
    week_start, week_end = _week_bounds()
    weeks = sequence(period_index(start - 1, WEEK), period_index(end, WEEK))
    return ranges.withColumn("week", explode(weeks)).select(
        *WEEK_KEYS,
        greatest(start, week_start - 1).alias("start_s"),
        least(end, week_end + 1).alias("end_s"),
        ((start >= week_start) & (start < week_end)).cast("bigint").alias("row_count"),
        seconds_in_period(start, end, col("week"), WEEK).alias("reported_seconds"),
    )


def _build_aggregations() -> list[Column]:
    return [
        F.max("end_s").alias("end_s"),
        F.sum("row_count").alias("row_count"),
        F.sum("reported_seconds").alias("reported_seconds"),
    ]


def _preaggregate_ranges(weekly_ranges: DataFrame) -> DataFrame:
    """Pre-aggregate ranges to at most ``_NUM_SALT_BUCKETS`` rows per machine, week and start.

    A plain aggregation would use the Spark session's shuffle partition count regardless of input
    size. Here the shuffle comes first, so a salt keeps duplicates of one range from skewing a task.
    """
    keys = [*WEEK_KEYS, "start_s", "salt"]
    salted = weekly_ranges.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        repartition_by_input_size(salted, *keys, weight=_PREAGGREGATION_WEIGHT)
        .groupBy(keys)
        .agg(*_build_aggregations())
    )


def merge_within_weeks(weekly_ranges: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent rows produced by ``split_by_week``.

    ``ordinal`` is the running count of sessions started in the week, and ``previous_end`` is the
    end of the week's previous row. The output can be merged again with new weekly ranges, which is
    how streaming updates it incrementally.
    """
    start, (week_start, _) = col("start_s"), _week_bounds()
    week_window = Window.partitionBy(WEEK_KEYS).orderBy(start)
    is_session_start = start > coalesce("reach", week_start - 1)
    return (
        repartition_by_input_size(_preaggregate_ranges(weekly_ranges), *WEEK_KEYS)
        .groupBy(*WEEK_KEYS, start)
        .agg(*_build_aggregations())
        .withColumn("reach", F.max("end_s").over(preceding_rows_frame(week_window)))
        .withColumn(
            "ordinal", count_if(is_session_start).over(rows_so_far(week_window))
        )
        .groupBy(*WEEK_KEYS, "ordinal")
        .agg(
            F.max(when(is_session_start, col("reach"))).alias("previous_end"),
            F.min(start).alias("start_s"),
            *_build_aggregations(),
        )
    )


def trim_to_week_bounds(merged_ranges: DataFrame) -> DataFrame:
    """Clip ranges to their week. ``opens`` and ``closes`` flag an unclipped start and end."""
    start, end = col("start_s"), col("end_s")
    week_start, week_end = _week_bounds()
    return merged_ranges.filter((start < week_end) & (end > week_start)).withColumns(
        {
            "opens": start >= week_start,
            "closes": end <= week_end,
            "start_s": greatest(start, week_start),
            "end_s": least(end, week_end),
        }
    )


def sessionize_ranges(ranges: DataFrame) -> DataFrame:
    """Build session pieces from non-empty ranges given as ``node_id``, ``start_s`` and ``end_s``."""
    return trim_to_week_bounds(merge_within_weeks(split_by_week(ranges)))


def build_session_pieces(intervals: DataFrame) -> DataFrame:
    """Return one row per session and week, with the part [``start_s``, ``end_s``) in that week.

    ``opens`` and ``closes`` flag whether the session itself starts and ends in the piece.
    ``row_count`` counts the input rows that start in the piece, and ``reported_seconds`` sums the
    durations of all input rows within it, including overlaps.
    """
    return sessionize_ranges(get_active_ranges(intervals))


def _compute_cross_week_context(pieces: DataFrame) -> DataFrame:
    """Compute, per machine and week, the values from other weeks needed to rebuild its sessions.

    These windows span a whole machine, but see only one row per week.
    """
    is_continuation = ~col("opens")
    weekly_stats = pieces.groupBy(WEEK_KEYS).agg(
        count_if("opens").alias("opened"),
        F.max("end_s").alias("last_end"),
        F.max(when(is_continuation, col("end_s"))).alias("carried_end"),
        F.sum(when(is_continuation, col("row_count"))).alias("carried_rows"),
    )
    prior_weeks_window = preceding_rows_frame(
        Window.partitionBy("node_id").orderBy("week")
    )
    # Weeks that continue the same session have the same sessions_before value.
    session_order_window = Window.partitionBy("node_id").orderBy(
        "sessions_before", "week"
    )
    same_session_window = Window.partitionBy("node_id", "sessions_before")
    return (
        weekly_stats.withColumns(
            {
                "sessions_before": zeroifnull(F.sum("opened").over(prior_weeks_window)),
                "end_before": F.max("last_end").over(prior_weeks_window),
            }
        )
        .withColumns(
            {
                "tail_end": F.max("carried_end").over(same_session_window),
                "tail_rows": F.sum("carried_rows").over(same_session_window),
            }
        )
        .withColumns(
            {
                name: lead(name).over(session_order_window)
                for name in ("tail_end", "tail_rows")
            }
        )
        .filter(col("opened") > 0)
        .select(*WEEK_KEYS, "sessions_before", "end_before", "tail_end", "tail_rows")
    )


def merge_session_pieces(pieces: DataFrame) -> DataFrame:
    """Merge pieces into sessions, numbered from 1 per machine, with the downtime before each."""
    is_session_end = col("closes")
    start = col("start_s")
    tail_row_count = when(is_session_end, 0).otherwise(col("tail_rows"))
    return (
        pieces.filter("opens")
        .join(_compute_cross_week_context(pieces), WEEK_KEYS)
        .select(
            "node_id",
            (col("sessions_before") + col("ordinal")).alias("session_no"),
            start.alias("start_epoch"),
            when(is_session_end, col("end_s"))
            .otherwise(col("tail_end"))
            .alias("end_epoch"),
            (col("row_count") + tail_row_count).alias("row_count"),
            (start - coalesce("previous_end", "end_before")).alias("gap_seconds"),
        )
    )


def build_sessions(intervals: DataFrame) -> DataFrame:
    """Build each machine's sessions. Inactive rows never split a session."""
    return merge_session_pieces(build_session_pieces(intervals))


def build_overlap_free_profiles(
    pieces: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Build profiles that count each second once, and report the standard profile's overcount."""
    covered_seconds = col("active_seconds")
    totals = pieces.groupBy("node_id").agg(
        F.sum(col("end_s") - col("start_s")).alias("active_seconds"),
        F.sum("reported_seconds").alias("reported_seconds"),
        F.min("start_s").alias("start_epoch"),
        F.max("end_s").alias("end_epoch"),
    )
    return with_span(totals).select(
        "node_id",
        covered_seconds.alias("covered_seconds"),
        (col("reported_seconds") - covered_seconds).alias("surplus_seconds"),
        "start_epoch",
        "end_epoch",
        (24 * covered_seconds / col("span_seconds")).alias("avg_hours_per_day"),
        rule.is_met().alias("qualified"),
    )
