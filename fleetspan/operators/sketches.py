"""Single-pass approximations using mergeable sketches whose size is independent of fleet size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from fleetspan.functions.epochs import (
    DAY,
    epoch_day_to_date,
    epoch_to_month_start,
    overlapping_periods,
)
from fleetspan.functions.rows import explode_records
from fleetspan.operators.distributions import CHART_AXES
from fleetspan.operators.enrichment import with_utilization
from fleetspan.operators.intervals import (
    ACTIVE_STATE,
    DOWN,
    get_active_ranges,
    with_durations,
)

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DURATION_PERCENTILES = (25, 50, 75, 90, 99)
TRAILING_DAYS = (1, 7, 30)

# Maximum rank error of an approximate percentile, as a fraction of the row count.
RANK_ERROR = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# With c counters, a frequent-items sketch overcounts by less than 3 / c of all rows.
_COUNTERS_PER_HEAVY_HITTER = 20
_SKETCH_MERGE_GROUPS = 256


def _estimate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(value_col, quantiles, accuracy=round(4 / RANK_ERROR))
    exploded = explode_records(
        {"percentile": p, value_col: col("all")[i]} for i, p in enumerate(percentiles)
    )
    summary = df.groupBy(*group_cols).agg(
        estimates.alias("all"), count("*").alias(count_col)
    )
    return summary.select(*group_cols, exploded, count_col)


def estimate_profile_percentiles(
    profiles: DataFrame, percentiles: Sequence[int] = PROFILE_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of span and utilization. Each estimate is an observed value."""
    feature_values = with_utilization(profiles).select(
        explode_records({"feature": axis, "estimate": col(axis)} for axis in CHART_AXES)
    )
    return _estimate_percentiles(
        feature_values.dropna(), ["feature"], "estimate", percentiles, "machines"
    )


def estimate_duration_percentiles(
    intervals: DataFrame, percentiles: Sequence[int] = DURATION_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of up and down interval durations, grouped by start month."""
    durations = (
        with_durations(intervals.filter(col("event_type").isin(ACTIVE_STATE, DOWN)))
        .filter(col("signed_seconds") > 0)
        .withColumn("month_start", epoch_to_month_start(col("start_s")))
        .withColumnRenamed("signed_seconds", "duration_seconds")
    )
    group_cols = ["event_type", "month_start"]
    return _estimate_percentiles(
        durations, group_cols, "duration_seconds", percentiles, "interval_count"
    )


def estimate_active_machine_counts(
    intervals: DataFrame, trailing_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct active machines over trailing windows that end on each date with activity.

    One HyperLogLog sketch is built per day, and longer windows are unions of the daily sketches.
    """
    age = col("age")

    def estimate_distinct_count(window_days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < window_days, col("sketch")))
        # A self-union discards the sketch's running estimate, which depends on row order.
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch)).alias(
            f"machines_{window_days}d"
        )

    return (
        get_active_ranges(intervals)
        .withColumn(
            "day", explode(overlapping_periods(col("start_s"), col("end_s"), DAY))
        )
        .groupBy("day")
        .agg(hll_sketch_agg("node_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .withColumn("age", explode(sequence(lit(0), lit(max(trailing_days) - 1))))
        .groupBy(epoch_day_to_date(col("day") + age).alias("activity_date"))
        .agg(F.min(age).alias("age"), *map(estimate_distinct_count, trailing_days))
        .filter(age == 0)
        .drop("age")
    )


def find_heavy_hitters(intervals: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the machines that account for at least ``min_share`` of all rows, regardless of content.

    There are no false negatives. Counts may be overestimated by up to ``min_share / 5`` of all rows,
    so a machine just below the threshold may also be returned. There is no shuffle by machine: each
    task builds a frequent-items sketch, and the sketches are merged in two stages.
    """
    num_counters = lit(math.ceil(_COUNTERS_PER_HEAVY_HITTER / min_share))
    max_machines = lit(math.ceil(1.25 / min_share))

    def call_top_k(step: str, input_col: str, size: Column) -> Column:
        return call_function(f"approx_top_k_{step}", col(input_col), size).alias(
            "sketch"
        )

    return (
        intervals.filter(col("node_id").isNotNull())
        .select(
            "node_id", (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            call_top_k("accumulate", "node_id", num_counters),
            count("*").alias("total_rows"),
        )
        # The combine step fails on an empty partition. Grouping by a constant avoids that case.
        .groupBy(lit(True))
        .agg(
            call_top_k("combine", "sketch", num_counters),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(call_top_k("estimate", "sketch", max_machines), "total_rows")
        .select(inline("sketch").alias("node_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") / col("total_rows") >= min_share)
    )
