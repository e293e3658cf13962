"""Vectorized maximum-likelihood Weibull fits for many groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_MAX_STEPS = 200
_TOLERANCE = 1e-13


def fit_weibull(value_counts: Column) -> Column:
    """Estimate ``shape`` and ``scale`` from an array of (``value``, ``count``) structs.

    The values must be positive, and each array needs at least two distinct values.
    """
    return arrow_udf(_fit_weibull_batch, "shape double, scale double")(value_counts)


def _fit_weibull_batch(tallies: pa.Array) -> pa.Array:
    """Solve the shape equation for all rows of a batch, by Newton's method with bisection."""
    lengths = tallies.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    values, counts = (
        field.to_numpy().astype(float) for field in tallies.flatten().flatten()
    )

    def group_mean(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * terms, offsets) / np.add.reduceat(
            weights, offsets
        )

    # Normalize by each group's maximum so that powers cannot overflow, however large the shape is.
    group_max = np.maximum.reduceat(values, offsets)
    logs = -np.log1p((np.repeat(group_max, lengths) - values) / values)
    mean_log = group_mean(logs, counts)

    shape = -1 / mean_log
    low, high = shape, np.full_like(shape, np.inf)
    for _ in range(_MAX_STEPS):
        weights = counts * np.exp(np.repeat(shape, lengths) * logs)
        weighted_mean = group_mean(logs, weights)
        residual = weighted_mean - mean_log - 1 / shape
        low = np.where(residual < 0, shape, low)
        high = np.where(residual > 0, shape, high)
        candidate = shape - residual / (
            group_mean(logs * logs, weights) - weighted_mean**2 + 1 / shape**2
        )
        converged = np.abs(candidate - shape) <= _TOLERANCE * shape
        if converged.all():
            break
        shape = np.where(
            converged | ((low < candidate) & (candidate < high)),
            candidate,
            (low + high) / 2,
        )

    scale = group_max * group_mean(
        np.exp(np.repeat(shape, lengths) * logs), counts
    ) ** (1 / shape)
    return pa.StructArray.from_arrays([shape, scale], names=["shape", "scale"])
