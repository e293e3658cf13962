"""Daily session time per machine, and metrics derived from that time series.

``machine_days`` takes session pieces and the other operators take its result. Their windows are
partitioned by machine with one row per day, so partition size is bounded by the date range rather
than by the size of the trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from fleetspan.functions.epochs import DAY, HOUR, epoch_day_to_date, overlapping_periods
from fleetspan.functions.frames import all_rows, preceding_rows_frame
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.operators.sessions import WEEK_KEYS
from fleetspan.runtime import repartition_by_input_size


def _machine_day_window() -> WindowSpec:
    return Window.partitionBy("node_id").orderBy("day")


def _select_top_per_machine(df: DataFrame, *order_cols: Column) -> DataFrame:
    """Return each machine's row with the greatest ``order_cols``. Adds no sort after a window."""
    top_row = max_by(struct(*df.drop("node_id").columns), struct(*order_cols))
    return df.groupBy("node_id").agg(top_row.alias("best")).select("node_id", "best.*")


def machine_days(pieces: DataFrame) -> DataFrame:
    """Return one row per machine and epoch ``day`` with session time. Requires no shuffle."""
    midnight = col("day") * DAY
    start = greatest("start_s", midnight)
    end = least("end_s", midnight + DAY)
    return (
        pieces.withColumn(
            "day", explode(overlapping_periods(col("start_s"), col("end_s"), DAY))
        )
        .groupBy(*WEEK_KEYS, "day")
        .agg(
            F.sum(end - start).alias("active_seconds"),
            count_if(col("opens") & (col("start_s") >= midnight)).alias(
                "sessions_started"
            ),
            F.min(start).alias("start_s"),
            F.max(end).alias("end_s"),
        )
    )


def format_daily_activity(days: DataFrame) -> DataFrame:
    """Project daily activity onto the published machine-by-date schema."""
    date = epoch_day_to_date(col("day")).alias("activity_date")
    return days.select("node_id", date, "active_seconds", "sessions_started")


def qualify_by_active_days(
    days: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Return machines that satisfy ``rule`` over their active days rather than their full span."""
    count = F.count("*")
    seconds = F.sum("active_seconds")
    totals = days.groupBy("node_id").agg(
        count.alias("active_days"),
        seconds.alias("active_seconds"),
        (seconds / count / HOUR).alias("hours_per_active_day"),
        F.min("start_s").alias("start_epoch"),
        F.max("end_s").alias("end_epoch"),
    )
    return totals.filter(
        (col("active_days") >= rule.min_days)
        & (col("active_seconds") >= col("active_days") * rule.min_seconds_per_day)
    )


def find_most_active_window(
    days: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Find each machine's most active ``rule.min_days`` consecutive days, the earliest on ties.

    A window starts on an active day and may extend past the end of the trace.
    """
    # Subtracting running sums is O(1) per day; a sliding frame would re-aggregate its rows.
    through_end = _machine_day_window().rangeBetween(
        Window.unboundedPreceding, rule.min_days - 1
    )
    preceding = preceding_rows_frame(_machine_day_window())
    seconds = F.sum("active_seconds")
    count = F.count("*")
    windows = repartition_by_input_size(days, "node_id").select(
        "node_id",
        "day",
        (seconds.over(through_end) - zeroifnull(seconds.over(preceding))).alias(
            "active_seconds"
        ),
        (count.over(through_end) - count.over(preceding)).alias("active_days"),
    )
    total = col("active_seconds")
    required_seconds = rule.min_days * rule.min_seconds_per_day
    return _select_top_per_machine(windows, total, -col("day")).select(
        "node_id",
        epoch_day_to_date(col("day")).alias("window_start"),
        total,
        "active_days",
        (total >= required_seconds).alias("meets_average"),
    )


def find_longest_streak(days: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Find each machine's longest run of days with at least ``min_seconds``, the earliest on ties."""
    streak = struct(
        col("length").alias("streak_days"),
        epoch_day_to_date(col("start")).alias("first_day"),
        epoch_day_to_date(col("start") + col("length") - 1).alias("last_day"),
    )
    return (
        repartition_by_input_size(
            days.filter(col("active_seconds") >= min_seconds), "node_id"
        )
        .withColumn("streak", col("day") - row_number().over(_machine_day_window()))
        .groupBy("node_id", "streak")
        .agg(F.count("*").alias("length"), F.min("day").alias("start"))
        .groupBy("node_id")
        .agg(
            F.sum("length").alias("good_days"),
            F.count("*").alias("streak_count"),
            max_by(streak, struct("length", -col("start"))).alias("longest"),
        )
        .select("node_id", "good_days", "streak_count", "longest.*")
    )


def detect_availability_shift(
    days: DataFrame, min_days: int = 14, min_change_seconds: int = 2 * HOUR
) -> DataFrame:
    """Return machines with a change point in daily active time, and the first day at the new level.

    The series runs from a machine's first active day to its last, with idle days as 0. It is split
    where two means minimize the squared error, with at least ``min_days`` on each side, taking the
    earliest split on ties. The means must differ by at least ``min_change_seconds``.
    """
    full_frame = all_rows(_machine_day_window())
    first_day = F.min("day").over(full_frame)
    series = repartition_by_input_size(days, "node_id").select(
        "node_id",
        first_day.alias("first_day"),
        (F.max("day").over(full_frame) - first_day + 1).alias("length"),
        F.sum("active_seconds").over(full_frame).alias("total"),
        F.sum("active_seconds").over(_machine_day_window()).alias("before"),
        (col("day") + 1 - first_day).alias("next_day"),
        (lead("day").over(_machine_day_window()) - first_day).alias("next_active_day"),
    )
    length, total, prefix_sum, split = map(col, ("length", "total", "before", "cut"))

    # The squared error is concave across idle days, so only the endpoints of a gap can be optimal.
    earliest = greatest("next_day", lit(min_days))
    latest = least("next_active_day", length - min_days)
    endpoints = when(earliest < latest, array(earliest, latest)).otherwise(
        array(latest)
    )
    has_split = col("next_active_day").isNotNull() & (earliest <= latest)
    splits = series.filter(has_split).withColumn("cut", explode(endpoints))

    # The means differ by contrast / size_product, and the error falls as contrast^2 / size_product
    # rises. Use decimal arithmetic so that equally good splits compare as equal.
    contrast = F.abs(prefix_sum * length - total * split)
    size_product = split * (length - split)
    contrast_dec = contrast.cast("decimal(18, 0)")
    return (
        _select_top_per_machine(
            splits.withColumn("gain", contrast_dec * contrast_dec / size_product),
            col("gain"),
            -split,
        )
        .filter(contrast >= min_change_seconds * size_product)
        .select(
            "node_id",
            epoch_day_to_date(col("first_day") + split).alias("shift_date"),
            (prefix_sum / split / HOUR).alias("hours_before"),
            ((total - prefix_sum) / (length - split) / HOUR).alias("hours_after"),
        )
    )
