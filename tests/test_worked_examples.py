"""Tests that check analyses of small fleets against hand-computed values."""

import math
from datetime import date, datetime, timezone
from itertools import combinations

import pytest
from pytest import approx

from fleetspan.functions.epochs import DAY, HOUR, WEEK
from fleetspan.operators import (
    capacity,
    deadlines,
    hindsight,
    history,
    reliability,
    sessions,
)
from fleetspan.operators.continuity import audit_continuity
from fleetspan.operators.group_tests import compare_lifespan_quartiles
from fleetspan.plans import charts, fleet, machines, multivariate, uptime
from fleetspan.runtime import materialize, create_local_df
from fleetspan.sources.tables import FEED_SCHEMA
from tests.awkward import write_data_dir
from tests.building import (
    THREE_CLUSTER_MACHINES,
    profile_rows,
    make_profiles_df,
    collect_sorted_rows,
    make_trace_df,
)

# Machine 1 is always up. Machine 2 meets both thresholds exactly; 3 and 4 each miss one by a second.
# Machine 5 has a duplicate row for its only day, 6 has only a reversed interval, and 7 is never up.
TRACE = [
    (0, 1, "1", 0, 400 * DAY),
    (1, 2, "1", 0, 299 * HOUR),
    (2, 2, "1", 300 * DAY - HOUR, 300 * DAY),
    (3, 3, "1", 0, 299 * HOUR - 1),
    (4, 3, "1", 300 * DAY - HOUR, 300 * DAY),
    (5, 4, "1", 0, 300 * DAY - 1),
    (6, 5, "1", 31 * DAY, 32 * DAY),
    (6, 5, "1", 31 * DAY, 32 * DAY),
    (7, 6, "1", 9, 5),
    (8, 7, "0", 0, DAY),
    (9, 8, "1", 58 * DAY, 60 * DAY),
]
SAVED_PROFILES = [
    (1, 20.0, 29.99, 0, 1),
    (2, math.nan, 1.0, 0, 1),
    (9, 24.0, 30.0, 0, 1),
    (10, 23.9, 59.0, 0, 1),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"state_intervals": TRACE, "saved_profiles": SAVED_PROFILES}
    return write_data_dir(tmp_path_factory.mktemp("worked"), tables)


@pytest.fixture(scope="module")
def outage(spark):
    """Session pieces for four machines on a Thursday; three go down in the day's second hour."""
    ranges = {
        1: [(0, 1.5 * HOUR), (1.75 * HOUR, 2 * HOUR)],
        2: [(0.5 * HOUR, 1.5 * HOUR), (5 * HOUR, 6 * HOUR)],
        3: [(HOUR, 2 * HOUR)],
        4: [(0, 0.5 * HOUR), (HOUR, 3 * HOUR)],
    }
    return materialize(sessions.build_session_pieces(make_trace_df(spark, ranges)))


def test_qualification_funnel(spark, folder):
    counts = {
        "low_average": 1,
        "no_active_rows": 1,
        "no_span": 1,
        "qualified": 2,
        "short_span": 3,
    }
    expected = [(outcome, count, count / 8) for outcome, count in counts.items()]
    assert collect_sorted_rows(machines.qualification_funnel(spark, folder)) == expected


def test_threshold_sweep(spark, folder):
    cells = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(machines.threshold_sweep(spark, folder))
    }
    assert len(cells) == 42
    assert cells[300, 1] == (2, 400 * DAY + 300 * HOUR)
    assert cells[200, 1] == (3, 700 * DAY + 300 * HOUR - 1)
    assert cells[30, 2] == cells[200, 23] == (2, 700 * DAY - 1)
    assert (cells[365, 23], cells[500, 1]) == ((1, 400 * DAY), (0, 0))


def test_summary_of_qualified_and_unqualified_machines(spark, folder):
    unqualified, qualified = collect_sorted_rows(
        machines.qualified_fleet_summary(spark, folder)
    )
    low_pct = 100 / 24
    assert qualified == approx(
        (True, 2, (100 + low_pct) / 2, (100 + low_pct) / 2, 350, (100 - low_pct) / 100)
    )
    assert unqualified[:5] == approx(
        (False, 4, (low_pct + 100 + 200 + 100) / 4, 100, 151)
    )


def test_preview_returns_five_lowest_ids(spark, folder):
    actual = collect_sorted_rows(
        machines.profile_preview(spark, folder), "node_id", "avg_hours_per_day"
    )
    assert actual == [(1, 24), (2, 1), (3, 1), (4, 24), (5, 48)]


def test_profile_drift(spark, folder):
    actual = collect_sorted_rows(machines.profile_drift(spark, folder))
    assert actual[:3] == [
        (1, "both", 20, 24, 4),
        (2, "both", None, 1, None),
        (3, "new", None, 1, None),
    ]
    assert actual[6:] == [(9, "gone", 24, None, None), (10, "gone", 23.9, None, None)]


def test_span_hours_grid(spark, folder):
    cells = [(0, 20, 1, 1 / 3, 1.0), (1, 23, 1, 1 / 3, 0.5), (1, 24, 1, 1 / 3, 0.5)]
    assert collect_sorted_rows(charts.span_hours_grid(spark, folder)) == cells


def test_overlap_free_profile_counts_duplicate_interval_as_surplus(spark, folder):
    actual = collect_sorted_rows(uptime.overlap_free_profile(spark, folder))
    assert actual[1] == (2, 300 * HOUR, 0, 0, 300 * DAY, 1.0, True)
    assert actual[4] == (5, DAY, DAY, 31 * DAY, 32 * DAY, 24.0, False)


def test_active_day_qualification_allows_short_span_and_excludes_idle_days(
    spark, folder
):
    assert collect_sorted_rows(uptime.qualified_by_active_days(spark, folder)) == [
        (1, 400, 400 * DAY, 24.0, 0, 400 * DAY),
        (
            4,
            300,
            300 * DAY - 1,
            approx(24 - 1 / 300 / HOUR, rel=1e-12),
            0,
            300 * DAY - 1,
        ),
    ]


def test_monthly_top_machines_and_cohort_retention(spark, folder):
    top_machines = [
        row[1:]
        for row in collect_sorted_rows(fleet.monthly_top_machines(spark, folder))
    ]
    assert [node for _, node, _, _ in top_machines[:8]] == [1, 4, 2, 3, 1, 4, 5, 8]
    assert top_machines[7] == approx((4, 8, DAY, 100 / 28))

    cohorts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(fleet.cohort_retention(spark, folder))
    }
    january = date(1970, 1, 1)
    february = date(1970, 2, 1)
    assert cohorts[january, 1] == (4, 2, 56 * DAY, 0.5)
    assert cohorts[january, 9] == (4, 4, (31 + 27) * DAY - 1 + 2 * HOUR, 1.0)
    assert (cohorts[february, 0], cohorts[february, 1]) == (
        (2, 2, 2 * DAY, 1.0),
        (2, 1, DAY, 0.5),
    )


def test_machine_survival(spark, folder):
    assert collect_sorted_rows(
        fleet.machine_survival(spark, folder, trace_close=330 * DAY)
    ) == [
        approx((1, 6, 1, 0, 5 / 6)),
        approx((2, 5, 1, 0, 4 / 6)),
        approx((299, 4, 1, 0, 0.5)),
        approx((300, 3, 0, 2, 0.5)),
        approx((400, 1, 0, 1, 0.5)),
    ]


def test_backtest_has_no_lookahead_bias(spark, folder):
    day_299 = date(1970, 10, 27)
    day_300 = date(1970, 10, 28)
    assert collect_sorted_rows(
        uptime.qualification_backtest(spark, folder, [day_299, day_300])
    ) == [
        (day_299, False, 7, 1, 3, 31 * DAY - 1 + 2 * HOUR),
        (day_300, False, 5, 0, 5, 0),
        (day_300, True, 2, 1, 1, 30 * DAY),
    ]


def test_hourly_availability_and_weekly_seasonality(outage):
    assert collect_sorted_rows(capacity.compute_hourly_availability(outage)) == [
        (0, 3, 2 * HOUR, 2.0, 2),
        (HOUR, 4, 3.25 * HOUR, 3.25, 4),
        (2 * HOUR, 1, HOUR, 1.0, 1),
        (5 * HOUR, 1, HOUR, 1.0, 1),
    ]
    seasonality = collect_sorted_rows(capacity.compute_weekly_seasonality(outage))
    hourly_stats = [(0, 2, 3), (1, 3.25, 3), (2, 1, 0), (5, 1, 1)]
    assert len(seasonality) == 168
    assert [row for row in seasonality if row[2]] == [
        (4, hour, up_hours * HOUR, starts, approx(up_hours / 7.25))
        for hour, up_hours, starts in hourly_stats
    ]


def test_mass_outage_detection_and_recovery(outage):
    assert collect_sorted_rows(capacity.detect_mass_outages(outage, DAY)) == [
        (HOUR, 4, 3, 0.75)
    ]
    assert capacity.detect_mass_outages(outage, 2 * HOUR).isEmpty()
    assert collect_sorted_rows(reliability.compute_outage_recovery(outage, DAY)) == [
        (HOUR, 3, 1, 2, 2, 1)
    ]


def test_failure_repair_stats(spark, tmp_path):
    bounds = [(0, 10), (10, 30), (40, 50), (80, WEEK + 80), (WEEK + 190, WEEK + 230)]
    rows = [*((0, 1, "1", *pair) for pair in bounds), (0, 2, "1", 0, 5)]
    actual = collect_sorted_rows(
        uptime.failure_repair_stats(
            spark, write_data_dir(tmp_path, {"state_intervals": rows})
        )
    )
    assert actual[0] == approx(
        (1, 3, (WEEK + 80) / 4, WEEK, 50, 30, 110, (WEEK + 80) / (WEEK + 230))
    )
    assert actual[1] == (2, 0, 5, 5, None, None, None, 1)


def test_completion_probability_and_best_checkpoint_interval(spark):
    sessions_df = materialize(
        sessions.build_sessions(make_trace_df(spark, {1: [(0, 7260)], 2: [(0, 1000)]}))
    )
    probability_df = reliability.estimate_job_completion_probability(
        sessions_df, trace_close=DAY, job_hours=[1, 3]
    )
    assert collect_sorted_rows(probability_df) == [
        (1, 8260, 3661, 3661 / 8260),
        (3, 8260, 0, 0),
    ]
    assert collect_sorted_rows(
        hindsight.find_best_checkpoint_interval(sessions_df)
    ) == [
        (1, 120, 7200, 60, 0, 15, 900),
        (2, 15, 900, 60, 40, 15, 0),
    ]


def test_continuity_audit_handles_multi_week_interval(spark):
    contained = (2 * WEEK, 2 * WEEK + 5)
    after_gap = (3 * WEEK + 1.5, 4 * WEEK)
    ranges = [
        (0, 3 * WEEK),
        contained,
        contained,
        after_gap,
        (4 * WEEK, 5 * WEEK),
        (9 * WEEK, 7),
        (8, 8),
    ]
    assert collect_sorted_rows(audit_continuity(make_trace_df(spark, {1: ranges}))) == [
        (1, 7, 1, 1, 1, 1, 1, 1.5)
    ]


def test_cluster_assignment_skips_invalid_profile_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    valid_lines = [
        "1,2.0,3.0,4,5",
        "1,2.0,3.0,4,5",
        " 2 , 2e0 ,3,4",
        "3,2,3,4,oops,more",
    ]
    invalid_lines = [
        "node_id,a,b,c,d",
        "",
        ",2,3,4,5",
        "4,NaN,3,4,5",
        "5,2,3",
        "6,2,3,4.5,5",
        "7.0,2,3,4,5",
    ]
    lines = [(i, "a.csv", line) for i, line in enumerate(valid_lines + invalid_lines)]
    tables = {
        "saved_profiles": profile_rows(THREE_CLUSTER_MACHINES),
        "profile_lines": lines,
    }
    assigned_df = multivariate.assign_new_machines(
        spark, write_data_dir(tmp_path, tables)
    )
    assert collect_sorted_rows(assigned_df, "line_id", "node_id") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_tasks_pause_between_sessions_and_can_finish_at_session_end(spark):
    ranges = {
        1: [(23 * HOUR, 25 * HOUR), (30 * HOUR, 31 * HOUR), (8 * DAY, 8 * DAY + HOUR)]
    }
    tasks_df = deadlines.compute_task_turnarounds(
        sessions.build_session_pieces(make_trace_df(spark, ranges)), (2, 4)
    )
    in_hours = [
        (s // HOUR, size, t and t / HOUR)
        for _, s, size, t in collect_sorted_rows(tasks_df)
    ]
    assert in_hours == [
        (23, 2, 2),
        (23, 4, 170),
        (24, 2, 7),
        (24, 4, None),
        (192, 2, None),
        (192, 4, None),
    ]
    assert collect_sorted_rows(
        deadlines.compute_monthly_deadlines(tasks_df, (33, 50, 90))
    ) == [
        (date(1970, 1, 1), 2, 3, 2, 2 * HOUR, 7 * HOUR, None),
        (date(1970, 1, 1), 4, 3, 1, 170 * HOUR, None, None),
    ]


def test_daily_convergence_includes_message_logged_exactly_at_cutoff(spark):
    def make_logged_at(offset_seconds):
        return datetime.fromtimestamp(DAY + offset_seconds, timezone.utc)

    feed = [
        (1, make_logged_at(HOUR), 0, 1, "1", 0, 70),
        (2, make_logged_at(HOUR + 1e-6), 1, 2, "1", 0, 5),
    ]
    versions_df = history.build_version_history(
        make_trace_df(spark, {1: [(0, 100)] * 2}),
        create_local_df(spark, feed * 2, FEED_SCHEMA),
    )
    assert collect_sorted_rows(
        history.compute_daily_convergence(versions_df, (0, 1, 2)).drop("activity_date")
    ) == [
        (0, 200, 200, 75, 75),
        (1, 70, 0, 5, 75),
        (2, 75, 0, 0, 75),
    ]


def test_quartile_comparisons_match_brute_force(spark):
    hours = [[1, 2, 2], [2, 3, math.inf], [5, 5, 5], [5, math.nan, 5]]
    profiles = [(value, span, 0) for span, value in enumerate(sum(hours, []))]
    actual = collect_sorted_rows(
        compare_lifespan_quartiles(make_profiles_df(spark, profiles))
    )
    groups = [list(filter(math.isfinite, group)) for group in hours]
    for row, (a, b) in zip(actual, combinations(groups, 2), strict=True):
        u_statistic = sum((y > x) + (y == x) / 2 for x in a for y in b)
        ecdf_diffs = (
            sum(x <= v for x in a) / len(a) - sum(y <= v for y in b) / len(b)
            for v in a + b
        )
        assert row[2:5] == (len(a), len(b), approx(u_statistic / len(a) / len(b)))
        assert row[6] == approx(max(map(abs, ecdf_diffs)))
    assert (actual[0][5], actual[-1][5]) == (approx(2 / math.sqrt(2.4)), None)
    assert compare_lifespan_quartiles(make_profiles_df(spark, profiles[:3])).isEmpty()
    with pytest.raises(ValueError, match="edges"):
        compare_lifespan_quartiles(make_profiles_df(spark, [(1, 1, 0)] * 4))
