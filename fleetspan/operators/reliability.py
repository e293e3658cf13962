"""Failure, repair and survival statistics.

Medians and fits operate on each machine's *distinct* durations and their counts. Fewer than
sqrt(2 * S) distinct integers can sum to at most a span S: about 8,000 for a year, and 200,000 for
the widest supported span. This bounds the aggregation state per machine, however often it flaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    median,
    product,
    size,
    struct,
    try_divide,
    when,
)

from fleetspan.functions.epochs import DAY, HOUR, period_index
from fleetspan.functions.rows import explode_records
from fleetspan.operators.capacity import detect_mass_outages
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.sessions import merge_session_pieces
from fleetspan.stats.weibull import fit_weibull

JOB_HOURS = (1, 4, 8, 24, 72, 168)
RECOVERY_HOURS = (1, 6, 24)


def compute_failure_repair_stats(sessions: DataFrame) -> DataFrame:
    """Compute the failure count, uptime and downtime statistics, and availability per machine.

    Every gap between two sessions counts as a failure, whether or not an inactive row records it.
    """
    uptime = col("end_epoch") - col("start_epoch")
    downtime = col("gap_seconds")
    return sessions.groupBy("node_id").agg(
        count(downtime).alias("failures"),
        avg(uptime).alias("mean_up_seconds"),
        F.max(uptime).alias("longest_up_seconds"),
        avg(downtime).alias("mean_down_seconds"),
        median(downtime).alias("median_down_seconds"),
        F.max(downtime).alias("longest_down_seconds"),
        (F.sum(uptime) / (F.max("end_epoch") - F.min("start_epoch"))).alias(
            "availability"
        ),
    )


def fit_uptime_weibull(
    sessions: DataFrame, trace_close: int, min_sessions: int = 20
) -> DataFrame:
    """Fit a Weibull distribution to the durations of each machine's completed sessions.

    A ``shape`` below 1 means the hazard rate decreases with uptime, and above 1 that it increases.
    Machines with fewer than ``min_sessions`` sessions or only one distinct duration are excluded.
    """
    duration = col("end_epoch") - col("start_epoch")
    return (
        sessions.filter(col("end_epoch") < trace_close)
        .groupBy("node_id", duration.alias("value"))
        .count()
        .groupBy("node_id")
        .agg(
            F.sum("count").alias("session_count"),
            collect_list(struct("value", "count")).alias("tally"),
        )
        .filter((col("session_count") >= min_sessions) & (size("tally") > 1))
        .withColumn("fit", fit_weibull(col("tally")))
        .select(
            "node_id",
            "session_count",
            "fit.shape",
            col("fit.scale").alias("scale_seconds"),
        )
    )


def estimate_job_completion_probability(
    sessions: DataFrame, trace_close: int, job_hours: Sequence[int] = JOB_HOURS
) -> DataFrame:
    """Estimate the completion probability per job length, for a start at a random second of uptime.

    Start times for which the job would run past the end of the trace are excluded.
    """
    start = col("start_epoch")
    end = least("end_epoch", lit(trace_close))
    remaining_seconds = col("job_hours") * HOUR - 1
    eligible_starts = F.sum(
        greatest(least(end, trace_close - remaining_seconds) - start, lit(0))
    )
    successful_starts = F.sum(greatest(end - remaining_seconds - start, lit(0)))
    return (
        sessions.withColumn("job_hours", explode(lit(list(job_hours))))
        .groupBy("job_hours")
        .agg(
            eligible_starts.alias("start_seconds"),
            successful_starts.alias("completing_seconds"),
            try_divide(successful_starts, eligible_starts).alias("completion_odds"),
        )
    )


def compute_outage_recovery(
    pieces: DataFrame, trace_close: int, within_hours: Sequence[int] = RECOVERY_HOURS
) -> DataFrame:
    """Count the machines that recovered within each time limit, per ``detect_mass_outages`` hour.

    Each session end is matched to the following gap by grouping on machine and stop time, which
    avoids sorting a machine's sessions.
    """
    start = col("start_epoch")
    end = col("end_epoch")
    gap = col("gap_seconds")
    last_hour = period_index(end - 1, HOUR) * HOUR
    stop_and_recovery_events = [
        {
            "stop": end,
            "hour_epoch": when(start <= last_hour, last_hour),
            "downtime": None,
        },
        {"stop": start - gap, "hour_epoch": None, "downtime": gap},
    ]
    recovery_counts = (
        count_if(col("downtime") <= h * HOUR).alias(f"back_in_{h}h")
        for h in within_hours
    )
    recoveries = (
        merge_session_pieces(pieces)
        .select("node_id", explode_records(stop_and_recovery_events))
        .filter(col("stop") < trace_close)
        .groupBy("node_id", "stop")
        .agg(
            F.max("hour_epoch").alias("hour_epoch"), F.max("downtime").alias("downtime")
        )
        .groupBy("hour_epoch")
        .agg(*recovery_counts, count_if(col("downtime").isNull()).alias("never_back"))
    )
    outages = detect_mass_outages(pieces, trace_close)
    return outages.select("hour_epoch", "machines_lost").join(recoveries, "hour_epoch")


def estimate_machine_survival(
    intervals: DataFrame, trace_close: int, grace_days: int = 30
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of machine lifetimes, in whole days.

    A machine counts as departed if it was last up more than ``grace_days`` before the end of the
    trace. The others may still be in the fleet, so their lifetimes are right-censored.
    """
    last_end = F.max("end_s")
    lifetimes = (
        get_active_ranges(intervals)
        .groupBy("node_id")
        .agg(
            period_index(last_end - F.min("start_s"), DAY).alias("lifetime_days"),
            (last_end < trace_close - grace_days * DAY).alias("has_left"),
        )
        .groupBy("lifetime_days")
        .agg(
            count_if("has_left").alias("departed"),
            count_if(~col("has_left")).alias("censored"),
        )
    )
    # These windows are not partitioned, but hold at most one row per day of the trace.
    departed = col("departed")
    censored = col("censored")
    at_risk = F.sum(departed + censored).over(Window.orderBy(desc("lifetime_days")))
    survival = product(1 - departed / col("at_risk")).over(
        Window.orderBy("lifetime_days")
    )
    life_table = lifetimes.select(
        "lifetime_days", at_risk.alias("at_risk"), departed, censored
    )
    return life_table.withColumn("survival", survival)
