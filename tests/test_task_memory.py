"""Tests that per-task memory stays bounded as the input grows."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, pmod, spark_partition_id, when, xxhash64

from fleetspan import runtime
from fleetspan.functions.epochs import DAY, HOUR
from fleetspan.jobs.loading import write_daily_activity
from fleetspan.models import next_day
from fleetspan.operators import daily, neighbours, sessions
from tests.building import collect_sorted_rows, make_trace_df


def largest_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture(scope="module")
def traces(spark):
    """Materialized ranges for 300 and 1,200 machines, with longer daily uptime from day 20 on."""
    day = col("id") % 40
    start = day * DAY + pmod(xxhash64("id"), 12 * HOUR)
    end = start + when(day < 20, HOUR).otherwise(9 * HOUR)
    columns = (
        floor(col("id") / 40).alias("node_id"),
        start.alias("start_s"),
        end.alias("end_s"),
    )
    fleet_dfs = (
        spark.range(40 * num_machines, numPartitions=1) for num_machines in (300, 1200)
    )
    return [runtime.materialize(fleet_df.select(*columns)) for fleet_df in fleet_dfs]


@pytest.fixture
def growth(traces, monkeypatch):
    """Return a function giving the growth factor of an operator's largest partition on 4x input."""
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", 16_000)

    def measure(operator):
        small, large = (
            largest_partition_size(operator(sessions.sessionize_ranges(df)))
            for df in traces
        )
        return large / small

    return measure


def test_up_hours_partition_size_is_bounded(growth):
    assert growth(neighbours.up_hours) < 2


def test_unknown_input_size_uses_default_partition_count(spark):
    df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "node_id bigint")
    plan = (
        runtime.repartition_by_input_size(df, "node_id")
        ._jdf.queryExecution()
        .analyzed()
    )
    assert plan.numPartitions() == runtime.target_task_count(spark)


def test_up_hours_does_not_explode_long_sessions_into_hourly_rows(spark):
    half_hour = HOUR // 2
    ranges = {
        1: [(-200 * HOUR - half_hour, 300 * HOUR + half_hour - 1)],
        2: [
            (half_hour + 1, 64 * HOUR + 900),
            (65 * HOUR - 900, 66 * HOUR),
            (70 * HOUR, 70 * HOUR + 9),
        ],
        3: [(63 * HOUR + 1, 63 * HOUR + 1 + half_hour)],
    }
    pieces_df = sessions.build_session_pieces(make_trace_df(spark, ranges))
    assert (
        neighbours._split_into_hour_runs(pieces_df).count()
        <= 3 * pieces_df.count()
        == 24
    )

    expected = {1: range(-201, 300), 2: range(1, 66), 3: range(63, 64)}
    for node, count, spans, masks in collect_sorted_rows(
        neighbours.up_hours(pieces_df)
    ):
        up_hours = [
            64 * span + i
            for span, mask in zip(spans, masks)
            for i in range(64)
            if mask >> i & 1
        ]
        assert sorted(up_hours) == list(expected.pop(node)) and count == len(up_hours)
    assert not expected


def test_machine_days_partition_size_is_bounded(growth):
    assert growth(daily.machine_days) < 2


def test_weekly_bitmasks_partition_size_is_bounded(growth):
    assert (
        growth(
            lambda pieces_df: next_day._build_weekly_bitmasks(
                daily.machine_days(pieces_df), HOUR
            )
        )
        < 2
    )


def test_daily_table_rows_per_file_are_bounded(spark, traces, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", 16_000)
    output_dir = str(tmp_path / "daily")
    max_row_counts = []
    for ranges_df in traces:
        columns = (
            "node_id",
            "'1' event_type",
            "1d * start_s start_time",
            "1d * end_s end_time",
        )
        write_daily_activity(ranges_df.selectExpr(*columns), output_dir)
        rows_per_file = dict(
            spark.read.parquet(output_dir)
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        assert sum(rows_per_file.values()) == ranges_df.count()
        max_row_counts.append(max(rows_per_file.values()))
    assert max_row_counts[1] < 2 * max_row_counts[0]


def test_availability_shift_partition_size_is_bounded(growth):
    assert (
        growth(
            lambda pieces_df: daily.detect_availability_shift(
                daily.machine_days(pieces_df)
            )
        )
        < 2
    )


def test_every_shuffle_scales_partition_count_with_input_size(traces, monkeypatch):
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", 2_000)

    def get_shuffle_partition_counts(ranges_df):
        days_df = daily.machine_days(sessions.sessionize_ranges(ranges_df))
        plan = days_df._jdf.queryExecution().executedPlan().toString()
        return [
            int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
        ]

    small, large = map(get_shuffle_partition_counts, traces)
    assert len(small) == len(large) == 2
    assert all(
        large_count > 3 * small_count for small_count, large_count in zip(small, large)
    )


def test_duplicate_ranges_avoid_skew_and_merge_into_one_piece(
    spark, set_conf, monkeypatch
):
    # Simulate a large trace: one scan task per file, and more aggregation tasks than scan tasks.
    set_conf("spark.sql.files.openCostInBytes", "1g")
    monkeypatch.setattr(runtime, "_STORED_BYTES_PER_TASK", 250)
    duplicates_df = spark.range(6400, numPartitions=64).selectExpr(
        "7L node_id", "5L start_s", "9L end_s"
    )
    ranges_df = runtime.materialize(duplicates_df)
    preaggregated_df = sessions._preaggregate_ranges(sessions.split_by_week(ranges_df))
    rows_per_partition = (
        preaggregated_df.groupBy(spark_partition_id()).sum("row_count").collect()
    )
    assert max(row_count for _, row_count in rows_per_partition) < 0.3 * 6400
    columns = "start_s", "end_s", "ordinal", "row_count", "reported_seconds"
    assert collect_sorted_rows(sessions.sessionize_ranges(ranges_df), *columns) == [
        (5, 9, 1, 6400, 4 * 6400)
    ]


def test_most_active_window_partition_size_is_bounded(growth):
    assert (
        growth(
            lambda pieces_df: daily.find_most_active_window(
                daily.machine_days(pieces_df)
            )
        )
        < 2
    )


def test_longest_streak_partition_size_is_bounded(growth):
    assert (
        growth(
            lambda pieces_df: daily.find_longest_streak(daily.machine_days(pieces_df))
        )
        < 2
    )


def run_with_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
