"""Backtests of qualification and checkpointing policies against the historical trace."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from fleetspan.functions.epochs import (
    DAY,
    epoch_day_to_date,
    date_to_epoch,
    overlap_seconds,
    period_index,
)
from fleetspan.functions.numbers import integer_divide
from fleetspan.operators.intervals import get_active_durations, get_active_ranges
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.operators.sessions import sessionize_ranges
from fleetspan.runtime import materialize

CHECKPOINT_MINUTES = (5, 15, 30, 60, 120, 240, 480)


def backtest_qualification(
    intervals: DataFrame,
    dates: Sequence[date],
    rule: QualificationRule = DEFAULT_RULE,
    trial_days: int = 30,
) -> DataFrame:
    """Compare qualified and unqualified machines' uptime over the ``trial_days`` after each date.

    The rule is evaluated on the trace truncated at that date. A machine counts as delivering if it
    reaches the rule's daily average during the trial, with overlapping intervals counted once.
    """
    cutoffs = [date_to_epoch(day) for day in dates]
    trial_seconds = trial_days * DAY
    exploded_cutoffs = explode(lit(cutoffs).cast("array<bigint>"))
    start = col("start_s")
    end = col("end_s")
    cutoff = col("cutoff")
    clipped_end = least(end, cutoff)
    prior_activity = (
        get_active_durations(intervals)
        .withColumn("cutoff", exploded_cutoffs)
        .filter(start < cutoff)
        .groupBy("node_id", cutoff)
        .agg(
            F.sum(greatest(clipped_end - start, lit(0))).alias("active_seconds"),
            (F.max(clipped_end) - F.min(start)).alias("span_seconds"),
        )
    )
    trial_ranges = get_active_ranges(intervals).filter(
        (end > min(cutoffs)) & (start < max(cutoffs) + trial_seconds)
    )
    trial_activity = (
        sessionize_ranges(trial_ranges)
        .withColumn("cutoff", exploded_cutoffs)
        .filter((end > cutoff) & (start < cutoff + trial_seconds))
        .groupBy("node_id", cutoff)
        .agg(
            F.sum(overlap_seconds(start, end, cutoff, cutoff + trial_seconds)).alias(
                "delivered"
            )
        )
    )
    delivered_seconds = zeroifnull("delivered")
    required_seconds = trial_days * rule.min_seconds_per_day
    return (
        prior_activity.join(trial_activity, ["node_id", "cutoff"], "left")
        .groupBy(
            epoch_day_to_date(period_index(cutoff, DAY)).alias("as_of"),
            rule.is_met().alias("qualified"),
        )
        .agg(
            count("*").alias("machines"),
            count_if(delivered_seconds >= required_seconds).alias(
                "delivering_machines"
            ),
            count_if(delivered_seconds == 0).alias("absent_machines"),
            F.sum(delivered_seconds).alias("delivered_seconds"),
        )
    )


def find_best_checkpoint_interval(
    sessions: DataFrame,
    candidate_minutes: Sequence[int] = CHECKPOINT_MINUTES,
    checkpoint_seconds: int = 60,
) -> DataFrame:
    """Find the checkpoint interval that retains the most compute time on each machine.

    From the start of each session, work runs in compute-then-checkpoint cycles, and only completed
    cycles are retained. ``gain_seconds`` is the improvement over ``fleet_minutes``, the best single
    interval for the whole fleet. Ties are broken by the shortest interval.
    """
    candidate_minutes, duration = sorted(candidate_minutes), col("end_epoch") - col(
        "start_epoch"
    )
    retained = (
        F.sum(integer_divide(duration, 60 * m + checkpoint_seconds)) * (60 * m)
        for m in candidate_minutes
    )
    machine_totals = materialize(
        sessions.groupBy("node_id").agg(
            F.sum(duration).alias("up"), array(*retained).alias("kept")
        )
    )

    def argmax(values: Column) -> Column:
        return array_position(values, array_max(values)).cast("int")

    fleet_totals = array(
        *(F.sum(col("kept")[i]) for i in range(len(candidate_minutes)))
    )
    fleet_best_index = machine_totals.agg(argmax(fleet_totals)).scalar()
    max_retained = array_max("kept")
    best_minutes = element_at(lit(candidate_minutes), argmax(col("kept")))
    overhead = integer_divide(max_retained, 60 * best_minutes) * checkpoint_seconds
    return machine_totals.select(
        "node_id",
        best_minutes.alias("best_minutes"),
        max_retained.alias("kept_seconds"),
        overhead.alias("saving_seconds"),
        (col("up") - max_retained - overhead).alias("lost_seconds"),
        element_at(lit(candidate_minutes), fleet_best_index).alias("fleet_minutes"),
        (max_retained - element_at("kept", fleet_best_index)).alias("gain_seconds"),
    )
