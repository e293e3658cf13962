"""Tests for least squares, its bootstrap confidence band and Huber regression against NumPy."""

import numpy as np
import pytest
from pytest import approx

from fleetspan.operators import features, trend
from fleetspan.runtime import create_local_df
from fleetspan.stats.bootstrap import confidence_band
from fleetspan.stats.huber import fit_huber_line
from fleetspan.stats.regression import fit_least_squares
from tests.building import THREE_CLUSTER_MACHINES, make_profiles_df, collect_sorted_rows


def make_points_df(spark, x, y):
    return create_local_df(
        spark, zip(map(float, x), map(float, y)), "x double, y double"
    )


def make_noisy_line(count, noise):
    rng = np.random.default_rng(count)
    x = rng.exponential(200, count).round(2)
    return x, 20 + 0.05 * x + noise * rng.standard_t(3, count)


def test_constant_x_gives_null_fit(spark):
    points_df = make_points_df(spark, [0.1] * 30, range(30)).repartition(7)
    assert collect_sorted_rows(fit_least_squares(points_df)) == [(30, None, None, None)]
    assert collect_sorted_rows(fit_huber_line(points_df, 10.0)) == [
        (30, None, None, None)
    ]
    assert confidence_band(points_df).isEmpty()


def test_constant_y_gives_zero_slope_and_null_correlation(spark):
    points_df = make_points_df(spark, range(30), [0.1] * 30).repartition(7)
    assert collect_sorted_rows(fit_least_squares(points_df)) == [
        (30, 0.0, approx(0.1), None)
    ]
    assert collect_sorted_rows(fit_huber_line(points_df, 10.0)) == [
        approx((30, 0.0, 0.1, 0.0))
    ]


def test_two_points_give_zero_width_confidence_band(spark):
    band = np.array(
        collect_sorted_rows(confidence_band(make_points_df(spark, [1, 3], [5, 9])))
    )
    assert band[:, 2:] == approx(np.repeat(3 + 2 * band[:, 1:2], 3, axis=1))


@pytest.mark.parametrize("copies", [0, 100])
def test_confidence_band_matches_brute_force_bootstrap(spark, copies):
    x, y = make_noisy_line(300, noise=10)
    x[:copies], y[:copies] = 500.0, 10.0
    points_df = make_points_df(spark, x, y)
    band = np.array(collect_sorted_rows(confidence_band(points_df)))
    _, grid, fit, low, high = band.T

    resamples = np.random.default_rng(0).integers(len(x), size=(10_000, len(x)))
    predictions = [
        np.polyval(np.polyfit(x[indices], y[indices], 1), grid) for indices in resamples
    ]
    bounds = np.percentile(predictions, [2.5, 97.5], axis=0)
    assert grid == approx(np.linspace(x.min(), x.max(), 100))
    assert fit == approx(np.polyval(np.polyfit(x, y, 1), grid))
    assert (np.abs([low, high] - bounds) < 0.1 * (bounds[1] - bounds[0])).all()
    assert np.array(
        collect_sorted_rows(confidence_band(points_df.repartition(3)))
    ) == approx(band, rel=1e-10)


@pytest.mark.parametrize("count, noise", [(500, 1), (500, 30), (41, 3000), (7, 1e5)])
def test_huber_fit_matches_iteratively_reweighted_least_squares(spark, count, noise):
    x, y = make_noisy_line(count, noise)
    coeffs = np.polyfit(x, y, 1)
    for _ in range(5000):
        abs_residuals = np.abs(y - np.polyval(coeffs, x))
        coeffs = np.polyfit(x, y, 1, w=np.sqrt(10 / np.maximum(abs_residuals, 10)))
    loss = np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * (abs_residuals - 5)
    ).mean()
    assert collect_sorted_rows(fit_huber_line(make_points_df(spark, x, y), 10.0)) == [
        approx((count, *coeffs, loss), 1e-8)
    ]


def test_correlation_does_not_overflow_on_extreme_value(spark):
    machines = [*THREE_CLUSTER_MACHINES, (1e200, 350, 7)]
    hours, spans, _ = np.array(machines).T
    r = np.corrcoef(spans, hours / 1e200)[0, 1]
    slope = np.polyfit(spans, hours / 1e200, 1)[0]
    profiles_df = make_profiles_df(spark, machines)
    fit = trend.fit_lifespan_trend(profiles_df).first()
    assert (fit.r, fit.slope) == approx((r, slope * 1e200 / 24 * 100))
    assert features.compute_correlations(
        features.build_feature_space(profiles_df)
    ).first().pearson == approx(r)
