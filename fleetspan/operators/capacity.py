"""Hourly fleet capacity, measured as the number of machines up.

A sweep line avoids exploding long sessions into hours. Each session piece emits a +1 and a -1
event, the events are summed across machines, and a running sum gives the number of machines up.
Pieces never cross week boundaries, so each week is an independent window partition that starts
from zero and has at most one row per second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    HOURS_PER_WEEK,
    period_index,
    overlapping_periods,
    seconds_in_period,
    epoch_day_to_weekday,
)
from fleetspan.functions.rows import explode_records


def compute_hourly_availability(pieces: DataFrame) -> DataFrame:
    """Compute distinct machines, active seconds, and mean and peak concurrency per active hour."""
    start = col("start_s")
    hour_epoch = col("hour") * HOUR
    # An hour's distinct machines are those up in its first second plus those first seen later in it.
    hour_offset = pmod(start, HOUR)
    already_counted = (hour_offset == 0) | (col("previous_end") > start - hour_offset)
    boundary_events = [
        {"second": start, "step": 1, "joined": when(already_counted, 0).otherwise(1)},
        {"second": col("end_s"), "step": -1, "joined": 0},
    ]
    deltas = (
        pieces.select("week", explode_records(boundary_events))
        .groupBy("week", "second")
        .agg(F.sum("step").alias("step"), F.sum("joined").alias("joined"))
    )
    week_window = Window.partitionBy("week").orderBy("second")
    second = col("second")
    until = col("until")
    machines_up = col("up")
    new_machines = when(second <= hour_epoch, machines_up).otherwise(col("joined"))
    active_seconds = F.sum(
        machines_up * seconds_in_period(second, until, col("hour"), HOUR)
    )
    return (
        deltas.withColumn("up", F.sum("step").over(week_window))
        .withColumn("until", lead(second).over(week_window))
        .filter(machines_up > 0)
        .withColumn("hour", explode(overlapping_periods(second, until, HOUR)))
        .groupBy("week", hour_epoch.alias("hour_epoch"))
        .agg(
            F.sum(new_machines).alias("machines"),
            active_seconds.alias("active_seconds"),
            (active_seconds / HOUR).alias("mean_up"),
            F.max(machines_up).alias("peak_up"),
        )
        .drop("week")
    )


def compute_hourly_totals(
    pieces: DataFrame, trace_close: int | None = None
) -> DataFrame:
    """Compute the fleet metrics that need only hourly granularity, for hours with session time.

    These are ``active_seconds``, ``sessions_started``, ``machines_up`` in the hour's first second,
    and ``machines_lost``, the subset of those machines whose session ends by the end of the hour.
    Sessions that last until ``trace_close`` are right-censored and do not count as lost.
    """
    start, end = col("start_s"), col("end_s")
    first_hour = period_index(start, HOUR)
    last_hour = period_index(end - 1, HOUR)
    is_lost = col("closes") & (start <= last_hour * HOUR)
    if trace_close is not None:
        is_lost &= end < trace_close
    step = col("step")
    offset = col("second") - col("hour") * HOUR
    flag = col("flag")
    boundary_events = [
        {"hour": first_hour, "second": start, "step": 1, "flag": col("opens")},
        {"hour": last_hour, "second": end, "step": -1, "flag": is_lost},
    ]
    deltas = (
        pieces.select("week", explode_records(boundary_events))
        .groupBy("week", "hour")
        .agg(
            F.sum(step).alias("net_step"),
            F.sum(step * offset).alias("missed_seconds"),
            F.sum(when(offset > 0, step).otherwise(0)).alias("later_steps"),
            count_if(flag & (step > 0)).alias("started"),
            count_if(flag & (step < 0)).alias("lost"),
        )
    )
    week_window = Window.partitionBy("week").orderBy("hour")
    up_at_end = col("up_at_end")
    # Forward-fill the end-of-hour count until the next change, unless the count is zero.
    fill_until = when(up_at_end > 0, col("next_change") - 1).otherwise(col("hour"))

    def zero_if_filled(name: str) -> Column:
        return when(col("each_hour") == col("hour"), col(name)).otherwise(0)

    return (
        deltas.withColumn("up_at_end", F.sum("net_step").over(week_window))
        .withColumn("next_change", lead("hour").over(week_window))
        .withColumn("each_hour", explode(sequence("hour", fill_until)))
        .select(
            (col("each_hour") * HOUR).alias("hour_epoch"),
            (up_at_end * HOUR - zero_if_filled("missed_seconds")).alias(
                "active_seconds"
            ),
            zero_if_filled("started").alias("sessions_started"),
            (up_at_end - zero_if_filled("later_steps")).alias("machines_up"),
            zero_if_filled("lost").alias("machines_lost"),
        )
    )


def compute_weekly_seasonality(pieces: DataFrame) -> DataFrame:
    """Sum active time and session starts for each of the week's 168 hours. Weekday 1 is Monday."""
    metrics = ["active_seconds", "sessions_started"]
    hour_spine = pieces.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (col("id") * HOUR).alias("hour_epoch"),
        *(lit(0).alias(name) for name in metrics),
    )
    hour_epoch = col("hour_epoch")
    total_active_seconds = F.sum("active_seconds").over(Window.partitionBy())
    return (
        compute_hourly_totals(pieces)
        .select(hour_spine.columns)
        .union(hour_spine)
        .groupBy(
            epoch_day_to_weekday(period_index(hour_epoch, DAY)).alias("weekday"),
            period_index(pmod(hour_epoch, DAY), HOUR).cast("int").alias("hour_of_day"),
        )
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("share", try_divide("active_seconds", total_active_seconds))
    )


def detect_mass_outages(
    pieces: DataFrame, trace_close: int, min_lost: int = 3, min_lost_pct: int = 20
) -> DataFrame:
    """Return the hours in which many of the running machines went down, even if they recovered."""
    machines_up = col("machines_up")
    machines_lost = col("machines_lost")
    return (
        compute_hourly_totals(pieces, trace_close)
        .filter(
            (machines_lost >= min_lost)
            & (100 * machines_lost >= min_lost_pct * machines_up)
        )
        .select(
            "hour_epoch",
            machines_up,
            machines_lost,
            try_divide(machines_lost, machines_up).alias("lost_share"),
        )
    )
