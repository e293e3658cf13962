"""Single-pass means and covariances, with derived z-scores, PCA and Mahalanobis distances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, zeroifnull

_SINGULAR_EIGENVALUE = 1e-12
_MAX_SAFE_TO_SQUARE = 1e100


def overflow_safe_scale(low: float | None, high: float | None) -> float:
    """Return a divisor that keeps values within these bounds from overflowing when squared."""
    magnitude = max(abs(low or 0.0), abs(high or 0.0))
    return magnitude if magnitude > _MAX_SAFE_TO_SQUARE else 1.0


def dot(weights: Sequence[float], columns: Sequence[Column]) -> Column:
    """Return the weighted sum of the columns."""
    return sum(
        float(weight) * column for weight, column in zip(weights, columns, strict=True)
    )


@dataclass(frozen=True)
class Scaling:
    """Each column's mean and population standard deviation, which is 0 for a constant column."""

    columns: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    def z_scores(self) -> list[Column]:
        """Return a z-score expression for each column, or 0 for a constant column."""
        return [
            (col(name) - float(mean)) / float(stddev) if stddev else lit(0.0)
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]

    def restore(self, z_scores: np.ndarray) -> np.ndarray:
        """Convert standardized points back to their original units."""
        return self.means + z_scores * self.deviations


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA result, with one eigenvalue and one unit-length row of ``loadings`` per component."""

    eigenvalues: np.ndarray
    loadings: np.ndarray
    total_variance: float


@dataclass(frozen=True)
class Moments:
    """Row count, per-column bounds and scaling, and the sample covariance of the z-scores."""

    count: int
    bounds: list[tuple[float, float]]
    scaling: Scaling
    covariance: np.ndarray

    def correlation(self, i: int, j: int) -> float | None:
        """Return the overflow-safe Pearson correlation, or None if either column is constant."""
        stddev_product = np.sqrt(self.covariance[i, i] * self.covariance[j, j])
        return float(self.covariance[i, j] / stddev_product) if stddev_product else None

    def components(self, num_components: int) -> PrincipalComponents:
        """Return the top principal components, each signed so its largest loading is positive."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        loadings = eigenvectors.T[::-1][:num_components]
        largest_loadings = loadings[
            np.arange(num_components), np.abs(loadings).argmax(axis=1)
        ]
        return PrincipalComponents(
            eigenvalues=np.maximum(eigenvalues[::-1][:num_components], 0.0),
            loadings=loadings * np.sign(largest_loadings)[:, None] + 0.0,
            total_variance=float(np.trace(self.covariance)),
        )

    def scores(self, num_components: int) -> list[Column]:
        """Return expressions that project each row onto the top principal components."""
        z_scores = self.scaling.z_scores()
        return [
            dot(loadings, z_scores)
            for loadings in self.components(num_components).loadings
        ]

    def squared_mahalanobis(self) -> Column:
        """Return the squared Mahalanobis distance from the mean; null if covariance is singular."""
        components = self.components(len(self.covariance))
        if components.eigenvalues.min() <= _SINGULAR_EIGENVALUE:
            return lit(None).cast("double")
        squared_scores = [score * score for score in self.scores(len(self.covariance))]
        return dot(1 / components.eigenvalues, squared_scores)


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite, non-null columns.

    With fewer than two rows, every column is treated as constant.
    """
    count, bounds, means, pairwise_covariances = df.agg(
        F.count("*"),
        array(*(array(F.min(c), F.max(c)) for c in columns)),
        array(*(zeroifnull(avg(c)) for c in columns)),
        array(*(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))),
    ).first()

    scales = np.array([overflow_safe_scale(low, high) for low, high in bounds])
    if scales.max() > 1:
        scaled_columns = {
            name: col(name) / scale for name, scale in zip(columns, scales.tolist())
        }
        moments = compute_moments(df.withColumns(scaled_columns), columns)
        means = moments.scaling.means * scales
        stddevs = moments.scaling.deviations * scales
        covariance = moments.covariance
    else:
        population_cov = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(
            combinations_with_replacement(range(len(columns)), 2), pairwise_covariances
        ):
            if all(low != high for low, high in (bounds[i], bounds[j])):
                population_cov[i, j] = population_cov[j, i] = value
        stddevs = np.sqrt(np.diag(population_cov))
        divisors = np.where(stddevs > 0, stddevs, 1.0)
        covariance = (
            population_cov / np.outer(divisors, divisors) * count / max(count - 1, 1)
        )
    return Moments(
        count, bounds, Scaling(tuple(columns), np.array(means), stddevs), covariance
    )
