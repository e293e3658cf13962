"""A bootstrap confidence band for a least-squares line, with all resamples drawn in one pass.

This is the Poisson bootstrap: rather than drawing n rows with replacement, each row gets a
Poisson(1) weight in each resample, which needs no coordination between tasks. The weights depend
only on the point and the seed, so row order, partitioning and task retries do not affect them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from fleetspan.runtime import create_local_df, repartition_across_cores
from fleetspan.stats.blocks import sum_over_blocks
from fleetspan.stats.moments import Moments
from fleetspan.stats.regression import fit_trend

BAND_SCHEMA = "i int, x double, fit double, band_lo double, band_hi double"

_DRAW_LEVELS = 1 << 16
_DRAWS_PER_UINT64 = 4
_POINTS_PER_CHUNK = 64

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _uniform_draws(seeds: np.ndarray, num_draws: int) -> np.ndarray:
    """Generate ``num_draws`` uniform 16-bit random numbers for each seed."""
    increment, multiplier1, multiplier2 = map(np.uint64, _SPLITMIX_CONSTANTS)
    steps = np.arange(1, -(-num_draws // _DRAWS_PER_UINT64) + 1, dtype=np.uint64)
    state = seeds.astype(np.uint64)[:, None] + steps * increment
    state = (state ^ (state >> np.uint64(30))) * multiplier1
    state = (state ^ (state >> np.uint64(27))) * multiplier2
    return (state ^ (state >> np.uint64(31))).view(np.uint16)[:, :num_draws]


def _poisson_lookup_table(mean: float) -> np.ndarray:
    """Build an inverse-CDF table that maps each 16-bit random number to a Poisson quantile."""
    half_width = 8 * mean**0.5 + 8
    support = np.arange(
        max(int(mean - half_width), 0), int(mean + half_width), dtype=float
    )
    log_mass = np.cumsum(np.log(mean / np.maximum(support, 1)))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    upper_bounds = np.rint(cumulative / cumulative[-1] * _DRAW_LEVELS).astype(int)
    return np.repeat(support, np.diff(upper_bounds, prepend=0))


def _resampled_sums(block: np.ndarray, resamples: int) -> np.ndarray:
    """Compute each resample's weighted sums of 1, x, y, x*x and x*y over a block of points."""
    x, y, counts, seeds = block
    terms = np.array([np.ones_like(x), x, y, x * x, x * y])
    sums = np.zeros((len(terms), resamples))
    for mean in np.unique(counts):
        lookup_table = _poisson_lookup_table(mean)
        indices = np.flatnonzero(counts == mean)
        for start in range(0, len(indices), _POINTS_PER_CHUNK):
            chunk = indices[start : start + _POINTS_PER_CHUNK]
            sums += terms[:, chunk] @ lookup_table.take(
                _uniform_draws(seeds[chunk], resamples)
            )
    return sums


def confidence_band(
    points_df: DataFrame,
    resamples: int = 1000,
    confidence_level: float = 0.95,
    grid_size: int = 100,
    seed: int = 42,
    moments: Moments | None = None,
) -> DataFrame:
    """Evaluate the fitted line and its percentile band on a uniform grid from min to max ``x``.

    Resamples with only one distinct ``x`` cannot be fitted and are skipped. The result is empty if
    the input has fewer than two distinct ``x`` values.
    """
    trend = fit_trend(points_df, moments)
    if trend is None:
        return create_local_df(points_df.sparkSession, [], BAND_SCHEMA)

    # The m duplicates of a point share one Poisson(m) draw. Seeds are truncated to 53 bits so that
    # a double represents them exactly.
    distinct_df = repartition_across_cores(
        points_df.groupBy("x", "y").count(), "x", "y"
    ).select(
        trend.standardize(col("x")).alias("scaled_x"),
        (col("y") - trend.at(col("x"))).alias("residual"),
        "count",
        shiftrightunsigned(xxhash64(lit(seed), "x", "y"), 11).alias("seed"),
    )
    sums = sum_over_blocks(distinct_df, partial(_resampled_sums, resamples=resamples))
    sums = sums.reshape(-1, resamples)
    sums = sums[:, sums[0] * sums[3] - sums[1] ** 2 > 1e-12 * sums[0] * sums[3]]
    mean_x, mean_y, mean_xx, mean_xy = sums[1:] / sums[0]
    slopes = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2)

    grid = np.linspace(trend.low_x, trend.high_x, grid_size)
    residual_fits = mean_y + slopes * (trend.standardize(grid)[:, None] - mean_x)
    fit = trend.at(grid)
    low, high = fit + np.quantile(
        residual_fits, [(1 - confidence_level) / 2, (1 + confidence_level) / 2], axis=1
    )
    return create_local_df(
        points_df.sparkSession, zip(range(grid_size), grid, fit, low, high), BAND_SCHEMA
    )
