"""Repair an inconsistent trace into a timeline with exactly one state per machine and second.

When rows overlap, precedence goes to the latest start, then the highest ``seq``, and then the
active state. An overridden row applies again once the higher-priority row ends.

Conflicts are resolved independently per machine and week, in one sweep-line pass over the sorted
rows. Only the first and last run of each week are then merged across the machine's weeks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, greatest, lag, least, when

from fleetspan.functions.epochs import WEEK, overlapping_periods
from fleetspan.functions.rows import explode_records
from fleetspan.operators.intervals import (
    ACTIVE_STATE,
    DOWN,
    build_duration_columns,
    has_valid_times,
    is_active,
    with_durations,
)
from fleetspan.operators.sessions import WEEK_KEYS
from fleetspan.runtime import repartition_by_input_size, materialize

UP_STATE = "up"
DOWN_STATE = "down"
UNKNOWN_STATE = "unknown"
TIMELINE_COLUMNS = [
    "node_id",
    "period_no",
    "state",
    "start_epoch",
    "end_epoch",
    "disputed_seconds",
]

# A sweep task holds rows of both states, and sorts both its input intervals and its output runs.
_SWEEP_WEIGHT = 3
_RUNS_PER_BATCH = 10_000
_RUN_SCHEMA = (
    "node_id bigint, week bigint, ordinal bigint, is_edge boolean, "
    "state string, start_epoch bigint, end_epoch bigint, disputed_seconds bigint"
)


def _rejection_reason() -> Column:
    return (
        when(col("node_id").isNull(), "no_machine")
        .when(
            ~col("event_type").isin(ACTIVE_STATE, DOWN).eqNullSafe(True),
            "unknown_state",
        )
        .when(~has_valid_times().eqNullSafe(True), "bad_time")
        .when(
            build_duration_columns()["end_s"] <= build_duration_columns()["start_s"],
            "no_duration",
        )
    )


def get_rejected_rows(intervals: DataFrame) -> DataFrame:
    """Return the rows excluded from the timeline, unmodified, with the first matching ``reason``."""
    return intervals.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def _sweep_intervals(
    intervals: Iterable[tuple[int, int, str]], week_end: int
) -> list[list]:
    """Compute one week's runs from (start, end, state) intervals sorted by ascending priority."""
    runs, stack, cursor = [], [], week_end
    max_end_by_state = dict.fromkeys((UP_STATE, DOWN_STATE), week_end - WEEK)
    for start, end, interval_state in chain(
        intervals, [(week_end, week_end, UP_STATE)]
    ):
        while cursor < start:
            segment_end, state = stack[-1] if stack else (start, UNKNOWN_STATE)
            if stack and segment_end <= start:
                stack.pop()
            segment_end = min(segment_end, start)
            if not runs or runs[-1][0] != state:
                runs.append([state, cursor, cursor, 0])
            runs[-1][2] = segment_end
            runs[-1][3] += max(min(segment_end, *max_end_by_state.values()) - cursor, 0)
            cursor = segment_end
        # An interval that ends no later than a higher-priority one can never apply again.
        while stack and stack[-1][0] <= end:
            stack.pop()
        stack.append((end, interval_state))
        cursor, max_end_by_state[interval_state] = start, max(
            max_end_by_state[interval_state], end
        )
    return runs[:-1] if runs[-1][0] == UNKNOWN_STATE else runs


def _resolve_weekly_conflicts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)

    def generate_runs() -> Iterator[tuple]:
        for (node_id, week), intervals in groupby(rows, key=lambda row: row[:2]):
            runs = _sweep_intervals(
                (interval[2:] for interval in intervals), (week + 1) * WEEK
            )
            for ordinal, run in enumerate(runs):
                yield node_id, week, ordinal, ordinal in (0, len(runs) - 1), *run

    column_names = [column.split()[0] for column in _RUN_SCHEMA.split(",")]
    runs = generate_runs()
    while chunk := list(islice(runs, _RUNS_PER_BATCH)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), column_names)


def _compute_weekly_runs(intervals: DataFrame) -> DataFrame:
    start = col("start_s")
    end = col("end_s")
    week = col("week")
    state = when(is_active(), UP_STATE).otherwise(DOWN_STATE)
    weekly_intervals = (
        with_durations(intervals.filter(_rejection_reason().isNull()))
        .withColumn("week", explode(overlapping_periods(start, end, WEEK)))
        .groupBy(*WEEK_KEYS, start, end, "event_type")
        .agg(F.max("seq").alias("seq"))
    )
    return (
        repartition_by_input_size(weekly_intervals, *WEEK_KEYS, weight=_SWEEP_WEIGHT)
        .sortWithinPartitions(*WEEK_KEYS, start, "seq", is_active())
        .select(
            *WEEK_KEYS,
            greatest(start, week * WEEK),
            least(end, (week + 1) * WEEK),
            state,
        )
        .mapInArrow(_resolve_weekly_conflicts, _RUN_SCHEMA)
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Merge contiguous same-state runs across week boundaries, and fill gaps with ``unknown``.

    Each output row belongs to one ``week``. Its period number is that week's ``first_no`` plus
    ``ordinal``.
    """
    node_window = Window.partitionBy("node_id").orderBy("start_epoch")
    ordinal = col("ordinal")
    follows_gap = (ordinal == 0) & (col("start_epoch") > col("previous_end"))
    period_increment = (
        when(ordinal > 0, ordinal)
        .when(follows_gap, 2)
        .when(col("state") == lag("state").over(node_window), 0)
        .otherwise(1)
    )
    gap_record = {
        "ordinal": ordinal - 1,
        "state": UNKNOWN_STATE,
        "start_epoch": col("hole_start"),
        "end_epoch": col("start_epoch"),
        "disputed_seconds": 0,
    }
    run_record = {name: col(name) for name in gap_record}
    return (
        repartition_by_input_size(boundary_runs, "node_id")
        .withColumn("previous_end", lag("end_epoch").over(node_window))
        .withColumn("step", period_increment)
        .withColumn("period_no", F.sum("step").over(node_window))
        .groupBy("node_id", "period_no", "state")
        .agg(
            F.min("week").alias("week"),
            F.max(ordinal).alias("ordinal"),
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("disputed_seconds").alias("disputed_seconds"),
            F.min(when(follows_gap, col("previous_end"))).alias("hole_start"),
        )
        .select(
            *WEEK_KEYS,
            (col("period_no") - ordinal).alias("first_no"),
            explode_records([gap_record, run_record]),
        )
        .dropna(subset="start_epoch")
    )


def repair_timeline(intervals: DataFrame) -> DataFrame:
    """Return each machine's maximal ``up``, ``down`` and ``unknown`` runs, numbered from 1.

    ``disputed_seconds`` counts the seconds of a run that are covered by rows of both states.
    """
    # Sort by is_edge so that each of the two scans can skip the other's Parquet pages.
    runs = materialize(_compute_weekly_runs(intervals).sortWithinPartitions("is_edge"))
    interior_runs = runs.filter("NOT is_edge").drop("is_edge")
    periods = _merge_boundary_runs(runs.filter("is_edge")).unionByName(
        interior_runs, allowMissingColumns=True
    )
    first_period_no = F.max("first_no").over(Window.partitionBy(WEEK_KEYS))
    return (
        repartition_by_input_size(periods, *WEEK_KEYS)
        .withColumn("period_no", first_period_no + col("ordinal"))
        .select(TIMELINE_COLUMNS)
    )


def to_trace_lines(timeline: DataFrame) -> DataFrame:
    """Format the up and down runs as trace lines, using the period number as the row index."""
    state = when(col("state") == UP_STATE, ACTIVE_STATE).otherwise(DOWN)
    line = concat_ws("\t", "period_no", "node_id", state, "start_epoch", "end_epoch")
    return timeline.filter(col("state") != UNKNOWN_STATE).select(line.alias("line"))
