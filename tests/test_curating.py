"""Tests for timeline repair and trace version history. The invalid rows are synthetic."""

import math
from datetime import datetime, timezone

from fleetspan.functions.epochs import WEEK
from fleetspan.jobs import curating
from fleetspan.operators.activity import compute_total_active_time
from fleetspan.operators.repair import repair_timeline
from fleetspan.operators.trace_lines import parse_strict
from fleetspan.runtime import create_local_df
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.sources.text import read_lines
from tests.building import collect_sorted_rows


def test_repair_resolves_conflicts_and_rerun_overwrites_output(spark, tmp_path):
    rows = [
        (1, 1, "1", -10.9, 2 * WEEK),
        (2, 1, "0", 100, 200),
        (2, 1, "1", 100, 120),
        (3, 1, "0", 3 * WEEK, 3 * WEEK + 5),
        (4, None, "1", 0, 1),
        (5, 1, "UP", 0, 1),
        (6, 1, "1", math.nan, 1),
        (7, 1, "0", 5.2, 5.9),
    ]
    curating.repair_trace(
        create_local_df(spark, [(9, 9, "1", 0, 9), rows[-1]], INTERVAL_SCHEMA), tmp_path
    )
    timeline = curating.repair_trace(
        create_local_df(spark, rows, INTERVAL_SCHEMA), tmp_path
    )
    assert collect_sorted_rows(timeline) == [
        (1, 1, "up", -10, 120, 20),
        (1, 2, "down", 120, 200, 80),
        (1, 3, "up", 200, 2 * WEEK, 0),
        (1, 4, "unknown", 2 * WEEK, 3 * WEEK, 0),
        (1, 5, "down", 3 * WEEK, 3 * WEEK + 5, 0),
    ]
    reasons = ["no_machine", "unknown_state", "bad_time", "no_duration"]
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert collect_sorted_rows(rejected_df, "seq", "reason") == list(
        enumerate(reasons, start=4)
    )
    totals = compute_total_active_time(
        parse_strict(read_lines(spark, tmp_path / "trace"))
    )
    assert collect_sorted_rows(totals) == [(1, 2 * WEEK + 10 - 80)]


def test_runs_are_numbered_across_weeks_and_gaps_despite_duplicates_and_nulls(spark):
    rows = [
        (1, 1, "1", 0, 2 * WEEK + 50),
        (1, 1, "0", 10, 20),
        (2, 1, "0", 2 * WEEK + 10, 2 * WEEK + 20),
        (3, 1, "1", 4 * WEEK + 1, 4 * WEEK + 5),
        (4, 1, "0", 4 * WEEK + 9, 5 * WEEK),
        (5, 1, "1", 5 * WEEK, 5 * WEEK + 1),
        (5, 2, "0", -5, 5),
    ]
    invalid_rows = [(6, None, "1", 0, 9), (7, 1, None, 0, 9), (8, 1, "0", None, 9)]
    timeline = repair_timeline(
        create_local_df(spark, 2 * (rows + invalid_rows), INTERVAL_SCHEMA)
    )
    assert collect_sorted_rows(timeline) == [
        (1, 1, "up", 0, 10, 0),
        (1, 2, "down", 10, 20, 10),
        (1, 3, "up", 20, 2 * WEEK + 10, 0),
        (1, 4, "down", 2 * WEEK + 10, 2 * WEEK + 20, 10),
        (1, 5, "up", 2 * WEEK + 20, 2 * WEEK + 50, 0),
        (1, 6, "unknown", 2 * WEEK + 50, 4 * WEEK + 1, 0),
        (1, 7, "up", 4 * WEEK + 1, 4 * WEEK + 5, 0),
        (1, 8, "unknown", 4 * WEEK + 5, 4 * WEEK + 9, 0),
        (1, 9, "down", 4 * WEEK + 9, 5 * WEEK, 0),
        (1, 10, "up", 5 * WEEK, 5 * WEEK + 1, 0),
        (2, 1, "down", -5, 5, 0),
    ]
    assert repair_timeline(
        create_local_df(spark, invalid_rows, INTERVAL_SCHEMA)
    ).isEmpty()


def test_week_boundaries_are_scanned_and_numbered_once(spark):
    timeline = repair_timeline(
        create_local_df(spark, [(1, 1, "1", 0, 9)], INTERVAL_SCHEMA)
    )
    plan = timeline._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 2
        and plan.count("sum(step") == 1
        and "Join" not in plan
    )


def test_history_supports_point_in_time_reads(spark, tmp_path):
    day1, day2, day3 = (
        datetime(2023, 7, day, tzinfo=timezone.utc) for day in (1, 2, 3)
    )
    stored_df = create_local_df(spark, [(1, 7, "1", 0, 10)], INTERVAL_SCHEMA)
    messages = [
        (5, day2, 1, 7, "1", 0, 11),
        (6, day2, 1, 7, "1", 0, 12),
        (2, day3, 2, 7, "0", 0, 13),
    ]
    feed_df = create_local_df(spark, messages * 2, FEED_SCHEMA)
    for _ in range(2):
        history = curating.write_history(stored_df, feed_df, str(tmp_path))
    assert collect_sorted_rows(history, "seq", "version_no") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    snapshots = [
        curating.read_trace_as_of(spark, str(tmp_path), t) for t in (day1, day2, day3)
    ]
    assert [collect_sorted_rows(trace, "end_time") for trace in snapshots] == [
        [(10,)],
        [(12,)],
        [(12,), (13,)],
    ]
