"""Test task turnarounds against a sequential reference, and check shuffle size and skew."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.operators import deadlines, sessions
from fleetspan.runtime import create_local_df
from fleetspan.sources.tables import INTERVAL_SCHEMA
from tests.building import collect_sorted_rows, make_trace_df


def reference_turnarounds(node_id, ranges):
    first_start_by_day = {}
    for start, end in ranges:
        for day in range(start // DAY, (end - 1) // DAY + 1):
            first_start_by_day.setdefault(day, max(start, day * DAY))

    def compute_turnaround(task_start, remaining_seconds):
        for start, end in (
            (max(s, task_start), e) for s, e in ranges if e > task_start
        ):
            if remaining_seconds <= end - start:
                return start + remaining_seconds - task_start
            remaining_seconds -= end - start
        return None

    work_hours = deadlines.WORK_HOURS
    return [
        (node_id, t, hours, compute_turnaround(t, hours * HOUR))
        for t in first_start_by_day.values()
        for hours in work_hours
    ]


def make_irregular_sessions(seed):
    rng = random.Random(seed)
    start = -3 * WEEK
    ranges = []
    durations = [HOUR, 7 * HOUR, 16 * HOUR, DAY, 2 * WEEK] + [1, 59] * (seed % 3)
    for _ in range(40):
        ranges.append((start, start + rng.choice(durations)))
        start = ranges[-1][1] + rng.choice(durations)
    return ranges


@pytest.mark.parametrize("pieces_per_stretch", [1, 3, 500])
def test_turnarounds_are_independent_of_bucket_size(
    spark, monkeypatch, pieces_per_stretch
):
    monkeypatch.setattr(deadlines, "_PIECES_PER_STRETCH", pieces_per_stretch)
    ranges_by_node = {node_id: make_irregular_sessions(node_id) for node_id in range(6)}
    ranges_by_node[6] = [(day * DAY, day * DAY + 8 * HOUR) for day in range(30)]
    tasks = deadlines.compute_task_turnarounds(
        sessions.build_session_pieces(make_trace_df(spark, ranges_by_node))
    )
    assert collect_sorted_rows(tasks) == [
        task
        for node_id in ranges_by_node
        for task in reference_turnarounds(node_id, ranges_by_node[node_id])
    ]


def test_duplicate_and_invalid_rows_add_no_tasks(spark):
    # The invalid rows are synthetic test data.
    invalid_rows = [
        (1, None, "1", 0, DAY),
        (1, 1, None, 0, DAY),
        (2, 1, "1", None, DAY),
        (3, 1, "1", 0, math.nan),
        (4, 2, "1", 9, 9),
    ]
    duplicate_rows = [(1, 1, "1", 0, 2 * HOUR)] * 2
    for rows, expected in (
        (invalid_rows, []),
        (invalid_rows + duplicate_rows, reference_turnarounds(1, [(0, 2 * HOUR)])),
    ):
        pieces = sessions.build_session_pieces(
            create_local_df(spark, rows, INTERVAL_SCHEMA)
        )
        assert (
            collect_sorted_rows(deadlines.compute_task_turnarounds(pieces)) == expected
        )


def test_task_rows_are_generated_after_last_shuffle(spark):
    tasks = deadlines.compute_task_turnarounds(
        sessions.build_session_pieces(make_trace_df(spark, {1: [(0, WEEK)]}))
    )
    plan = tasks._jdf.queryExecution().executedPlan().toString()
    assert "work_hours" not in plan[plan.index("Exchange") :]
    assert plan.count("FileScan") == 2


def test_flapping_machine_does_not_cause_partition_skew(spark):
    ranges = spark.range(0, 4 * WEEK, 40).selectExpr(
        "7L node_id", "id start_s", "id + 5 end_s"
    )
    uptime_df = deadlines._with_cumulative_uptime(sessions.sessionize_ranges(ranges))
    exploded_df = deadlines._explode_by_uptime_bucket(uptime_df, deadlines.WORK_HOURS)
    partition_sizes = [
        size for _, size in exploded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 0.3 * sum(partition_sizes)
        and sum(partition_sizes) < 1.05 * ranges.count()
    )


def test_deadlines_are_exact_when_ranking_only_hourly_buckets(spark, monkeypatch):
    ranked_row_counts = []
    with_running_total = deadlines.with_running_total

    def running_total_spy(df, *args):
        ranked_row_counts.append(df.count())
        return with_running_total(df, *args)

    monkeypatch.setattr(deadlines, "with_running_total", running_total_spy)
    turnarounds = {
        1: list(range(HOUR, 3 * HOUR)),
        8: sorted(2 * list(range(8 * HOUR, 11 * HOUR, 7))) + [None] * 900,
        24: [None] * 3,
    }
    rows = [
        (0, work_hours, seconds)
        for work_hours, values in turnarounds.items()
        for seconds in values
    ]
    schema = "start_epoch bigint, work_hours int, turnaround_seconds bigint"
    percentiles = (0, 50, 51, 90, 100)
    actual_df = deadlines.compute_monthly_deadlines(
        create_local_df(spark, rows, schema), percentiles
    )
    assert collect_sorted_rows(actual_df.drop("month_start")) == [
        (work_hours, len(values), len(values) - values.count(None))
        + tuple(
            values[max(math.ceil(p * len(values) / 100), 1) - 1] for p in percentiles
        )
        for work_hours, values in turnarounds.items()
    ]
    assert ranked_row_counts == [7]
