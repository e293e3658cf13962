"""Least-squares linear regression. ``points_df`` needs finite, non-null columns ``x`` and ``y``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, regr_slope, stddev_pop, try_divide, when

from fleetspan.runtime import create_local_df
from fleetspan.stats.moments import Moments, compute_moments


def _is_non_constant(column: str) -> Column:
    # Comparing min and max is exact, whereas the computed variance of equal values may not be 0.
    return F.min(column) < F.max(column)


def slope_agg(x: str, y: str) -> Column:
    """Aggregate the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(
        _is_non_constant(x), when(_is_non_constant(y), regr_slope(y, x)).otherwise(0.0)
    )


def correlation_agg(x: str, y: str) -> Column:
    """Aggregate the Pearson correlation, or null if either column is constant.

    The values must be safe to square.
    """
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_is_non_constant(x) & _is_non_constant(y), correlation)


@dataclass(frozen=True)
class Trend:
    """A least-squares line, with summary statistics of the points it was fitted to."""

    slope: float
    mean_x: float
    mean_y: float
    deviation_x: float
    low_x: float
    high_x: float

    def at(self, x):
        """Evaluate the line at ``x``, which can be a number, an array or a column."""
        return self.mean_y + self.slope * (x - self.mean_x)

    def standardize(self, x):
        """Convert ``x`` to a z-score, so that sums of squares keep their precision."""
        return (x - self.mean_x) / self.deviation_x


def compute_point_moments(points_df: DataFrame) -> Moments:
    """Compute the moments for the fit and the correlation. Reusing them saves a scan."""
    return compute_moments(points_df, ["x", "y"])


def fit_trend(points_df: DataFrame, moments: Moments | None = None) -> Trend | None:
    """Fit a least-squares line, or return None if ``x`` has fewer than two distinct values."""
    moments = moments or compute_point_moments(points_df)
    stddev_x, stddev_y = moments.scaling.deviations.tolist()
    if not stddev_x:
        return None
    slope = (moments.correlation(0, 1) or 0.0) * stddev_y / stddev_x
    return Trend(slope, *moments.scaling.means.tolist(), stddev_x, *moments.bounds[0])


def fit_least_squares(
    points_df: DataFrame, moments: Moments | None = None
) -> DataFrame:
    """Return a single row with ``count``, ``slope``, ``intercept`` and the correlation ``r``."""
    moments = moments or compute_point_moments(points_df)
    trend = fit_trend(points_df, moments)
    coefficients = (trend.slope, trend.at(0.0)) if trend else (None, None)
    row = (moments.count, *coefficients, moments.correlation(0, 1))
    schema = "count bigint, slope double, intercept double, r double"
    return create_local_df(points_df.sparkSession, [row], schema)
