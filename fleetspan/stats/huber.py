"""Outlier-robust linear regression with the Huber loss. Each iteration is one aggregation."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, greatest, lit, when

from fleetspan.functions.numbers import clamp
from fleetspan.functions.rows import explode_records
from fleetspan.stats.regression import fit_trend

_MAX_PASSES = 200
_TOLERANCE = 1e-11
_BLEND_WEIGHTS = (0.0, 0.001, 0.03, 0.25, 1.0)


def _huber_loss(residual: Column, threshold: float) -> Column:
    abs_residual = F.abs(residual)
    return when(abs_residual <= threshold, abs_residual * abs_residual / 2).otherwise(
        threshold * (abs_residual - threshold / 2)
    )


@dataclass(frozen=True)
class _LineEvaluation:
    """The Huber loss and its derivatives for one (intercept, slope) over standardized ``x``.

    ``descent`` is the negative gradient, ``curvature`` is the Hessian, and ``reweighted`` is the
    normal matrix for iteratively reweighted least squares (IRLS).
    """

    line: np.ndarray
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    reweighted: np.ndarray

    def successors(self) -> list[np.ndarray]:
        """Return the candidate lines for the next iteration.

        The Newton step reaches the optimum once the correct points are within the threshold, but
        can overshoot before that. The IRLS step is slow but always reduces the loss. The
        candidates interpolate between the two.
        """
        blended_hessians = (
            (1 - alpha) * self.curvature + alpha * self.reweighted
            for alpha in _BLEND_WEIGHTS
        )
        return [
            self.line + np.linalg.lstsq(hessian, self.descent, rcond=1e-12)[0]
            for hessian in blended_hessians
        ]


def _evaluate_lines(
    scaled_df: DataFrame, lines: list[np.ndarray], threshold: float
) -> list[_LineEvaluation]:
    """Evaluate several candidate lines in one pass."""
    x, residual = col("x"), col("residual")
    clipped_residual = clamp(residual, -threshold, threshold)
    is_inlier = (F.abs(residual) <= threshold).cast("double")
    irls_weight = threshold / greatest(F.abs(residual), lit(threshold))
    candidates = explode_records(
        {"line": i, "level": float(intercept), "slope": float(slope)}
        for i, (intercept, slope) in enumerate(lines)
    )

    def weighted_gram_matrix(weight: Column) -> Column:
        cross_term = avg(weight * x)
        return array(
            array(avg(weight), cross_term), array(cross_term, avg(weight * x * x))
        )

    results = (
        scaled_df.select("x", "y", candidates)
        .withColumn("residual", col("y") - col("level") - col("slope") * x)
        .groupBy("line")
        .agg(
            avg(_huber_loss(residual, threshold)),
            array(avg(clipped_residual), avg(clipped_residual * x)),
            weighted_gram_matrix(is_inlier),
            weighted_gram_matrix(irls_weight),
        )
        .collect()
    )
    return [
        _LineEvaluation(lines[i], loss, *map(np.array, aggregates))
        for i, loss, *aggregates in sorted(results)
    ]


def _minimize_huber(
    scaled_df: DataFrame, initial_line: np.ndarray, threshold: float
) -> np.ndarray:
    """Iterate until the gradient is within tolerance or the loss stalls in double precision."""
    candidates = [initial_line]
    best_line = initial_line
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        evaluations = sorted(
            _evaluate_lines(scaled_df, candidates, threshold), key=lambda e: e.loss
        )
        for evaluation in evaluations:
            if np.abs(evaluation.descent).max() <= _TOLERANCE * threshold:
                return evaluation.line
        if not evaluations[0].loss < best_loss:
            return best_line
        candidates = evaluations[0].successors()
        best_line = evaluations[0].line
        best_loss = evaluations[0].loss
    raise ArithmeticError(f"the Huber fit did not converge in {_MAX_PASSES} passes")


def _fit_huber(
    points_df: DataFrame, threshold: float
) -> tuple[float | None, float | None]:
    """Return the Huber slope and intercept, initializing from the least-squares fit."""
    trend = fit_trend(points_df)
    if trend is None:
        return None, None
    scaled_df = points_df.select(trend.standardize(col("x")).alias("x"), "y")
    initial_line = np.array([trend.mean_y, trend.slope * trend.deviation_x])
    scaled_intercept, scaled_slope = _minimize_huber(
        scaled_df, initial_line, threshold
    ).tolist()
    slope = scaled_slope / trend.deviation_x
    return slope, scaled_intercept - slope * trend.mean_x


def fit_huber_line(points_df: DataFrame, threshold: float) -> DataFrame:
    """Fit a Huber line and return one row: ``count``, ``slope``, ``intercept`` and ``mean_loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. MLlib's Huber
    regression estimates that threshold itself, so it solves a different problem.
    """
    slope, intercept = (
        lit(value).cast("double") for value in _fit_huber(points_df, threshold)
    )
    residual = col("y") - (intercept + slope * col("x"))
    return points_df.agg(
        count("*").alias("count"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        avg(_huber_loss(residual, threshold)).alias("mean_loss"),
    )
