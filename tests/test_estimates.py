"""Test sketches against exact results and backtest models on held-out data."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    WEEK,
    date_to_epoch,
    epoch_to_month_start,
)
from fleetspan.models.capacity_forecast import forecast_capacity
from fleetspan.models.early_qualification import predict_qualification
from fleetspan.models.next_day import predict_next_day
from fleetspan.operators import sketches
from fleetspan.operators.capacity import compute_hourly_availability
from fleetspan.operators.daily import machine_days
from fleetspan.operators.enrichment import with_utilization
from fleetspan.operators.intervals import get_active_ranges, with_durations
from fleetspan.operators.qualification import qualified_machines
from fleetspan.operators.sessions import build_session_pieces
from fleetspan.plans.dates import (
    EARLY_JOIN_CUTOFF_EPOCH,
    LAST_TWO_WEEKS_START_EPOCH,
    LAST_MONTH_RANGE,
)
from fleetspan.sources.tables import read_table
from tests.building import collect_sorted_rows, make_trace_df


@pytest.fixture
def large_trace(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), "state_intervals")


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, data_root, awkward_dir):
    return str(data_root / "sf0.01") if request.param == "realistic" else awkward_dir


@pytest.fixture
def trace(spark, folder):
    return read_table(spark, folder, "state_intervals")


def assert_within_rank_error(estimate, percentile, count, values):
    quantile = percentile / 100
    values = np.asarray(values)
    assert count == len(values) and estimate in values
    assert (values < estimate).sum() <= (quantile + sketches.RANK_ERROR) * count + 1
    assert (values <= estimate).sum() >= (quantile - sketches.RANK_ERROR) * count - 1


def test_profile_percentiles_are_within_rank_error(spark, folder):
    profiles = read_table(spark, folder, "saved_profiles").repartition(5)
    exact_pdf = with_utilization(profiles).toPandas()
    estimates = sketches.estimate_profile_percentiles(profiles)
    assert estimates.count() == 14
    for feature, percentile, estimate, count in estimates.collect():
        assert_within_rank_error(
            estimate, percentile, count, exact_pdf[feature].dropna()
        )


def test_duration_percentiles_are_within_rank_error(trace):
    durations = defaultdict(list)
    df = with_durations(trace).select(
        "event_type", epoch_to_month_start(col("start_s")), "signed_seconds"
    )
    for state, month, seconds in df.collect():
        if state in ("0", "1") and seconds > 0:
            durations[state, month].append(seconds)
    estimates = sketches.estimate_duration_percentiles(trace.repartition(5)).collect()
    assert len(estimates) == 5 * len(durations)
    for state, month, percentile, estimate, count in estimates:
        assert_within_rank_error(estimate, percentile, count, durations[state, month])


def test_distinct_machine_counts_are_within_tolerance(trace):
    machines_by_day = defaultdict(set)
    for node_id, start, end in get_active_ranges(trace).collect():
        for day in range(start // DAY, (end - 1) // DAY + 1):
            machines_by_day[day].add(node_id)
    estimates = collect_sorted_rows(sketches.estimate_active_machine_counts(trace))
    assert [date_to_epoch(row[0]) // DAY for row in estimates] == sorted(
        machines_by_day
    )
    for activity_date, *counts in estimates:
        day = date_to_epoch(activity_date) // DAY
        exact_counts = [
            len(set().union(*(machines_by_day[day - i] for i in range(n))))
            for n in (1, 7, 30)
        ]
        assert counts == approx(exact_counts, rel=0.03, abs=1)


def test_large_distinct_counts_are_accurate_and_ignore_order_and_duplicates(spark):
    trace = make_trace_df(
        spark, {n: [(n % 2 * DAY, n % 2 * DAY + 1)] for n in range(40_000)}
    )
    counts = collect_sorted_rows(
        sketches.estimate_active_machine_counts(trace.coalesce(1))
    )
    assert counts[-1][1:] == approx((20_000, 40_000, 40_000), rel=0.03)
    assert (
        collect_sorted_rows(
            sketches.estimate_active_machine_counts(trace.union(trace).repartition(40))
        )
        == counts
    )


@pytest.mark.parametrize("coalesce", [True, False])
def test_finds_heavy_hitters_when_machines_outnumber_counters(
    spark, set_conf, coalesce
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    node_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 200000 THEN bigint(sqrt(id)) ELSE id END"
    trace = spark.range(400_000, numPartitions=3).selectExpr(
        f"{node_id_expr} AS node_id"
    )
    exact_counts = Counter(trace.toArrow()["node_id"].to_pylist())
    heavy_hitters = collect_sorted_rows(sketches.find_heavy_hitters(trace))
    assert {node_id for node_id, count in exact_counts.items() if count >= 400} <= {
        row[0] for row in heavy_hitters
    }
    for node_id, estimate, total in heavy_hitters:
        assert (
            total == 400_000
            and exact_counts[node_id] >= 320
            and abs(estimate - exact_counts[node_id]) <= 80
        )


def test_first_month_predicts_qualification_better_than_base_rate(large_trace):
    backtest = predict_qualification(large_trace, EARLY_JOIN_CUTOFF_EPOCH)
    pdf = backtest.predictions.toPandas()
    test_pdf = pdf[pdf.held_out]
    train_pdf = pdf[~pdf.held_out]
    assert (pdf.held_out == (pdf.node_id % 5 == 0)).all() and pdf.probability.between(
        0, 1
    ).all()
    assert backtest.error == approx(
        ((test_pdf.probability - test_pdf.qualified) ** 2).mean()
    )
    base_rate = train_pdf.qualified.mean()
    assert backtest.baseline_error == approx(
        ((base_rate - test_pdf.qualified) ** 2).mean()
    )
    assert backtest.test_rows >= 100 and backtest.error < 0.8 * backtest.baseline_error
    early_qualified_df = qualified_machines(large_trace).where(
        col("start_epoch") < EARLY_JOIN_CUTOFF_EPOCH
    )
    assert collect_sorted_rows(early_qualified_df, "node_id") == sorted(
        zip(pdf.node_id[pdf.qualified])
    )


def test_future_activity_of_held_out_machine_does_not_leak_into_predictions(spark):
    def predict(held_out_days):
        ranges = {
            node_id: [(0, (400 if node_id % 2 else node_id) * DAY)]
            for node_id in range(1, 40)
        }
        trace = make_trace_df(spark, {**ranges, 0: [(7, held_out_days * DAY + 7)]})
        return np.array(
            collect_sorted_rows(
                predict_qualification(trace, DAY).predictions, "probability"
            )
        )

    assert predict(30) == approx(predict(500))


def test_next_day_model_beats_previous_day_baseline(large_trace):
    backtest = predict_next_day(
        machine_days(build_session_pieces(large_trace)), *LAST_MONTH_RANGE
    )
    assert backtest.test_rows >= 1000 and backtest.error < 0.7 * backtest.baseline_error


def test_next_day_rows_and_labels_match_daily_table(trace):
    daily_df = machine_days(build_session_pieces(trace))
    active_seconds = {
        (node_id, day): s
        for node_id, day, s in collect_sorted_rows(
            daily_df, "node_id", "day", "active_seconds"
        )
    }
    start_day, end_day = (date_to_epoch(day) // DAY for day in LAST_MONTH_RANGE)
    target_keys = {
        (n, day + i)
        for n, day in active_seconds
        for i in range(1, 29)
        if start_day <= day + i < end_day
    }
    positive_keys = {key for key, total in active_seconds.items() if total >= HOUR}
    backtest = predict_next_day(daily_df, *LAST_MONTH_RANGE)
    actual = [
        (n, date_to_epoch(day) // DAY, label)
        for n, day, label, _ in collect_sorted_rows(backtest.predictions)
    ]
    assert actual == sorted((*key, key in positive_keys) for key in target_keys)
    label_changes = [
        ((node_id, day) in positive_keys) != ((node_id, day - 1) in positive_keys)
        for node_id, day in target_keys
    ]
    assert backtest.baseline_error == approx(np.mean(label_changes))


def test_open_session_end_time_does_not_leak_into_next_day_predictions(spark):
    def predict(end_day):
        ranges = {
            n: [(d * DAY, d * DAY + 2 * HOUR) for d in range(0, 59, n)]
            for n in range(1, 6)
        }
        daily_df = machine_days(
            build_session_pieces(
                make_trace_df(spark, {**ranges, 0: [(0, end_day * DAY)]})
            )
        )
        backtest = predict_next_day(daily_df, date(1970, 3, 1), date(1970, 3, 2))
        return np.array(
            collect_sorted_rows(backtest.predictions, "node_id", "probability")
        )

    assert predict(59) == approx(predict(90))


def test_forecast_beats_seasonal_naive_baseline(large_trace):
    pieces = build_session_pieces(large_trace)
    backtest = forecast_capacity(pieces, LAST_TWO_WEEKS_START_EPOCH)
    assert backtest.error < backtest.baseline_error
    capacity = dict(
        collect_sorted_rows(
            compute_hourly_availability(pieces), "hour_epoch", "mean_up"
        )
    )
    hours = range(
        LAST_TWO_WEEKS_START_EPOCH, LAST_TWO_WEEKS_START_EPOCH + 2 * WEEK, HOUR
    )
    last_week = [capacity[hour - WEEK] for hour in hours[:168]]
    expected = zip(hours, map(capacity.get, hours), last_week * 2)
    assert collect_sorted_rows(backtest.predictions.drop("forecast")) == list(expected)


@pytest.mark.parametrize("end", [0, 10 * WEEK])
def test_forecast_is_robust_to_outages_and_ignores_future_data(spark, end):
    ranges = [(-9 * WEEK, -5 * WEEK - DAY), (-5 * WEEK, -3 * DAY), (-2 * DAY, end)]
    backtest = forecast_capacity(
        build_session_pieces(make_trace_df(spark, {1: ranges})), start=0
    )
    assert collect_sorted_rows(backtest.predictions, "forecast") == [(1.0,)] * 336


def test_forecast_trains_on_full_history(spark):
    def forecast(old_ranges):
        pieces = build_session_pieces(
            make_trace_df(spark, {1: [*old_ranges, (-WEEK, 0)]})
        )
        return forecast_capacity(pieces, start=0).predictions.first().forecast

    sparse_ranges = [(week * WEEK, (week + 1) * WEEK) for week in range(-300, -100, 20)]
    assert (forecast(sparse_ranges), forecast([(-300 * WEEK, -100 * WEEK)])) == (0, 1)
