"""Tests for sessionization and derived metrics against brute-force reference implementations."""

import math

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import unix_date
from pytest import approx

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.operators import daily, reliability
from fleetspan.operators.continuity import audit_continuity
from fleetspan.operators.sessions import build_sessions, build_session_pieces
from fleetspan.plans.machines import TRACE_CONTINUITY_AUDIT_SQL
from fleetspan.sources.tables import read_table
from tests.building import collect_sorted_rows, make_trace_df
from tests.comparing import assert_same_rows, run_sql

week_boundary_strategy = st.builds(
    lambda w, s: w * WEEK + s, st.integers(-3, 3), st.integers(-2, 2)
)
machine_ranges_strategy = st.lists(
    st.tuples(week_boundary_strategy, week_boundary_strategy), max_size=8
)


def merge_by_hand(ranges):
    sessions = []
    for start, end in sorted(pair for pair in ranges if pair[0] < pair[1]):
        if sessions and start <= sessions[-1][2]:
            sessions[-1][2] = max(sessions[-1][2], end)
            sessions[-1][3] += 1
        else:
            gap = start - sessions[-1][2] if sessions else None
            sessions.append([len(sessions) + 1, start, end, 1, gap])
    return sessions


@given(st.lists(machine_ranges_strategy, min_size=40, max_size=40))
@example(
    [
        [(0, WEEK), (WEEK, 2 * WEEK)],
        [(0, WEEK - 1), (WEEK, WEEK + 1), (WEEK + 2, 3 * WEEK)],
    ]
)
@example([[(-(10**10), 10**10), (5, 6)], [(0, 5 * WEEK), (2 * WEEK + 5, 2 * WEEK + 6)]])
def test_sessions_are_independent_of_week_boundaries(spark, machines):
    actual = collect_sorted_rows(
        build_sessions(make_trace_df(spark, dict(enumerate(machines))))
    )
    expected = enumerate(map(merge_by_hand, machines))
    assert actual == [
        (node, *session) for node, sessions in expected for session in sessions
    ]


def test_continuity_audit_is_unaffected_by_weekly_partitioning(spark, awkward_dir):
    audit_df = audit_continuity(read_table(spark, awkward_dir, "state_intervals"))
    assert_same_rows(audit_df, run_sql(TRACE_CONTINUITY_AUDIT_SQL, awkward_dir))


def make_machine_days_df(spark, *hours_per_day):
    ranges = {
        node: [
            (day * DAY, day * DAY + hours * HOUR) for day, hours in enumerate(series)
        ]
        for node, series in enumerate(hours_per_day)
    }
    return daily.machine_days(build_session_pieces(make_trace_df(spark, ranges)))


def test_availability_shift_requires_two_weeks_on_each_side_and_two_hour_change(spark):
    days_df = make_machine_days_df(
        spark,
        [3] * 14 + [5] * 14,
        [3] * 14 + [4.99] * 14,
        [3] * 14 + [9] * 13,
        [20] * 20 + [0] * 30 + [20] * 20,
        [24] * 7 + [0] * 40 + [1],
    )
    shifts_df = daily.detect_availability_shift(days_df).withColumn(
        "shift_date", unix_date("shift_date")
    )
    assert collect_sorted_rows(shifts_df) == [
        (0, 14, 3, 5),
        (3, 20, 20, 8),
        (4, 14, 12, approx(1 / 34)),
    ]


def test_streak_and_window_ties_resolve_to_earliest(spark):
    days_df = make_machine_days_df(spark, [1, 1, 0.5] + [0] * 400 + [1, 1, 0.5])
    (streak,) = daily.find_longest_streak(days_df).collect()
    assert (*streak[1:4], str(streak.last_day)) == (4, 2, 2, "1970-01-02")
    (window,) = daily.find_most_active_window(days_df).collect()
    assert (str(window.window_start), *window[2:]) == ("1970-01-01", 9000, 3, False)


def weibull_by_bisection(durations):
    normalized = np.array(durations) / max(durations)
    low, high = 1e-3, 1e12
    for _ in range(200):
        shape = math.sqrt(low * high)
        log_mean_diff = (
            np.average(np.log(normalized), weights=normalized**shape)
            - np.log(normalized).mean()
        )
        low, high = (shape, high) if log_mean_diff < 1 / shape else (low, shape)
    return (
        len(durations),
        shape,
        max(durations) * np.mean(normalized**shape) ** (1 / shape),
    )


def test_weibull_fit_maximizes_likelihood_of_uncensored_sessions(spark):
    rng = np.random.default_rng(0)
    fittable_samples = [
        np.ceil(5000 * rng.weibull(shape, 200)).tolist() for shape in (0.4, 1, 6)
    ]
    fittable_samples += [
        [86_400] * 30 + [86_401],
        [1] * 500 + [10**7],
        [1] + [10**6] * 19,
    ]
    unfittable_samples = [[60] * 25, list(range(1, 20))]
    trace_end = 10**9
    ranges = {
        node: [
            (end - n, end) for n, end in zip(durations, np.cumsum(np.add(durations, 1)))
        ]
        + [(trace_end - 77, trace_end)]
        for node, durations in enumerate(fittable_samples + unfittable_samples)
    }
    actual = collect_sorted_rows(
        reliability.fit_uptime_weibull(
            build_sessions(make_trace_df(spark, ranges)), trace_end
        )
    )
    assert actual == [
        approx((n, *weibull_by_bisection(v)), 1e-9)
        for n, v in enumerate(fittable_samples)
    ]
