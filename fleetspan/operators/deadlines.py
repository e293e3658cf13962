"""How long work takes on machines that come and go, if it pauses while its machine is down.

On a clock that runs only while a machine is up, a task simply ends its size later than it began.
Finding the real time of that is a search among the machine's sessions. The clock is cut into
*stretches* that are searched separately, so a flapping machine is never sorted in one task. Tasks
far outnumber the pieces of sessions, so pieces are shuffled, and tasks are made where they end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    greatest,
    lag,
    lit,
    when,
    zeroifnull,
)

from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    epoch_to_month_start,
    period_index,
    overlapping_periods,
)
from fleetspan.functions.frames import all_rows, preceding_rows_frame, rows_so_far
from fleetspan.operators.sessions import WEEK_KEYS
from fleetspan.runtime import repartition_by_input_size, materialize
from fleetspan.stats.running import with_running_total

WORK_HOURS = (1, 8, 24, 168)
PERCENTS = (50, 90)

_NEVER = 2**53
# A stretch lasts as long as this many of its machine's average pieces. However uneven those are, it
# holds no more of them than about the square root of this number times the machine's up seconds.
_PIECES_PER_STRETCH = 500
_STRETCH_KEYS = ["node_id", "stretch"]


def _with_cumulative_uptime(pieces: DataFrame) -> DataFrame:
    """Each piece with the ``clock`` at its end, and its machine's ``stretch_seconds``.

    ``opens_day`` marks the first piece of a day. The windows that span a whole machine see only one
    row for each of its weeks.
    """
    start, end = col("start_s"), col("end_s")
    stored = materialize(pieces.select(*WEEK_KEYS, start, end))
    by_week = Window.partitionBy("node_id").orderBy("week")
    average = F.sum("seconds").over(all_rows(by_week)) / F.sum("pieces").over(
        all_rows(by_week)
    )
    weeks = (
        stored.groupBy(WEEK_KEYS)
        .agg(F.sum(end - start).alias("seconds"), F.count("*").alias("pieces"))
        .select(
            *WEEK_KEYS,
            zeroifnull(F.sum("seconds").over(preceding_rows_frame(by_week))).alias(
                "week_clock"
            ),
            ceil(_PIECES_PER_STRETCH * average).alias("stretch_seconds"),
        )
    )
    in_week = Window.partitionBy(WEEK_KEYS).orderBy(start)
    previous_day = period_index(lag(end).over(in_week) - 1, DAY)
    return stored.join(weeks, WEEK_KEYS).select(
        "node_id",
        start,
        end,
        (col("week_clock") + F.sum(end - start).over(rows_so_far(in_week))).alias(
            "clock"
        ),
        (~previous_day.eqNullSafe(period_index(start, DAY))).alias("opens_day"),
        "stretch_seconds",
    )


def _explode_by_uptime_bucket(
    clocked: DataFrame, work_hours: Sequence[int]
) -> DataFrame:
    """A copy of each piece in every ``stretch`` that it lies in, or that its tasks may end in."""
    start = col("start_s")
    end = col("end_s")
    clock = col("clock")

    def reached_after(hours: int) -> Column:
        last = clock + hours * HOUR
        return overlapping_periods(
            last - (end - start), last + 1, col("stretch_seconds")
        )

    starts_tasks = col("opens_day") | (
        period_index(end - 1, DAY) > period_index(start, DAY)
    )
    reached = array_distinct(concat(*map(reached_after, (0, *work_hours))))
    stretches = when(starts_tasks, reached).otherwise(reached_after(0))
    copies = clocked.withColumn("stretch", explode(stretches))
    return repartition_by_input_size(copies, *_STRETCH_KEYS, weight=1 + len(work_hours))


def _backfill_next_marker(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give the rows without a ``mark`` the one with the least ``clock`` not before their own."""
    latest_first = Window.partitionBy(*keys).orderBy(
        desc("clock"), desc_nulls_last("mark")
    )
    return (
        rows.withColumn(
            "next", F.last("mark", ignorenulls=True).over(rows_so_far(latest_first))
        )
        .filter(col("mark").isNull())
        .select(*rows.drop("mark").columns, col("next").alias("mark"))
    )


def compute_task_turnarounds(
    pieces: DataFrame, work_hours: Sequence[int] = WORK_HOURS
) -> DataFrame:
    """A task of each size for every machine and UTC day, from the day's first second of up time.

    ``turnaround_seconds`` pass from ``start_epoch`` until the machine has been up for
    ``work_hours``, and are null if its sessions run out first. Tasks do not compete.
    """
    start, end, day, clock = map(col, ("start_s", "end_s", "day", "clock"))
    # A piece gives its days' tasks and, without a day, a mark: how far real time leads the clock.
    is_mark, lead = day.isNull(), end - clock
    done_at = col("start_epoch") - lead + col("work_hours") * HOUR
    ends_here = period_index(done_at, col("stretch_seconds")) == col("stretch")
    tasks_and_marks = (
        _explode_by_uptime_bucket(_with_cumulative_uptime(pieces), work_hours)
        .withColumn(
            "day", explode(array_append(overlapping_periods(start, end, DAY), None))
        )
        .filter(is_mark | col("opens_day") | (day * DAY > start))
        .withColumn("work_hours", explode_outer(when(~is_mark, lit(list(work_hours)))))
        .withColumn("start_epoch", greatest(start, day * DAY))
        .filter(is_mark | ends_here)
        .withColumns({"clock": coalesce(done_at, clock), "mark": when(is_mark, lead)})
    )
    turnaround = col("mark") + clock - col("start_epoch")
    return _backfill_next_marker(tasks_and_marks, _STRETCH_KEYS).select(
        "node_id", "start_epoch", "work_hours", turnaround.alias("turnaround_seconds")
    )


def compute_monthly_deadlines(
    tasks: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Per UTC month of their start and size: the tasks, and the deadlines that some percent met.

    Deadlines are exact. Unfinished tasks count, so a deadline is null if too few tasks finished.
    Turnarounds are ranked by whole hours first, and by seconds only in the hour of a deadline.
    """
    keys = ["month_start", "work_hours"]
    seconds = col("seconds")
    counts = materialize(
        tasks.withColumn("month_start", epoch_to_month_start(col("start_epoch")))
        .groupBy(*keys, coalesce("turnaround_seconds", lit(_NEVER)).alias("seconds"))
        .count()
    ).withColumn("hour", period_index(seconds, HOUR))
    hours = materialize(
        counts.groupBy(*keys, "hour").agg(
            F.sum("count").alias("in_hour"),
            F.sum(when(seconds < _NEVER, col("count")).otherwise(0)).alias("finished"),
        )
    )
    totals = hours.groupBy(keys).agg(
        F.sum("in_hour").alias("tasks"), F.sum("finished").alias("finished_tasks")
    )

    def is_enough(count: str, percent: int) -> Column:
        return 100 * col(count) >= percent * col("tasks")

    def deadline(percent: int) -> Column:
        is_met = (seconds < _NEVER) & is_enough("within", percent)
        return F.min(when(is_met, seconds)).alias(f"deadline_{percent}_seconds")

    # The first hour is always kept, so that every month and size has a row whatever the percents.
    crossings = (is_enough("within", p) & ~is_enough("before", p) for p in percents)
    deciding = (
        with_running_total(hours, "within", "hour", col("in_hour"), keys)
        .join(broadcast(totals), keys)
        .withColumn("before", col("within") - col("in_hour"))
        .filter(reduce(or_, crossings, col("before") == 0))
    )
    in_hour = Window.partitionBy(*keys, "hour").orderBy(seconds)
    # Usable times span under 8,000 months, which bounds both broadcasts.
    return (
        counts.join(broadcast(deciding), [*keys, "hour"])
        .withColumn("within", col("before") + F.sum("count").over(in_hour))
        .groupBy(*keys, "tasks")
        .agg(F.max("finished_tasks").alias("finished_tasks"), *map(deadline, percents))
    )
