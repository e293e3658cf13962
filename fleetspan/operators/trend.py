"""Regression of utilization on lifespan. All operators take machine profiles as input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetspan.operators.enrichment import with_utilization
from fleetspan.stats.bootstrap import confidence_band
from fleetspan.stats.huber import fit_huber_line
from fleetspan.stats.moments import Moments
from fleetspan.stats.regression import fit_least_squares, compute_point_moments


def _select_regression_points(profiles: DataFrame) -> DataFrame:
    points = with_utilization(profiles).select("active_span_days", "utilization_pct")
    return points.toDF("x", "y").dropna()


def lifespan_moments(profiles: DataFrame) -> Moments:
    """Precompute the ``moments`` that the trend fit and confidence band would otherwise compute."""
    return compute_point_moments(_select_regression_points(profiles))


def fit_lifespan_trend(
    profiles: DataFrame, moments: Moments | None = None
) -> DataFrame:
    """Fit a least-squares regression of utilization on span, and report their correlation."""
    return fit_least_squares(
        _select_regression_points(profiles), moments
    ).withColumnRenamed("count", "machines")


def bootstrap_lifespan_trend_band(
    profiles: DataFrame,
    resamples: int = 1000,
    seed: int = 42,
    moments: Moments | None = None,
) -> DataFrame:
    """Evaluate the trend line and its 95% bootstrap confidence band at 100 span values."""
    return confidence_band(
        _select_regression_points(profiles),
        resamples=resamples,
        seed=seed,
        moments=moments,
    )


def fit_robust_lifespan_trend(
    profiles: DataFrame, threshold_pct: float = 10.0
) -> DataFrame:
    """Fit a Huber regression, which caps the influence of residuals beyond ``threshold_pct``."""
    return fit_huber_line(
        _select_regression_points(profiles), threshold_pct
    ).withColumnRenamed("count", "machines")
