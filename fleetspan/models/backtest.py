"""Evaluate predictions on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

_log = logging.getLogger(__name__)

SQUARED_ERROR = "mean squared error"
ABSOLUTE_ERROR = "mean absolute error"

_LOSS_FUNCTIONS = {
    SQUARED_ERROR: lambda residual: residual * residual,
    ABSOLUTE_ERROR: F.abs,
}


@dataclass(frozen=True)
class BacktestResult:
    """Predictions with model and naive baseline errors. Errors are None if there are no test rows."""

    predictions: DataFrame
    metric: str
    test_rows: int
    error: float | None
    baseline_error: float | None


def evaluate_predictions(
    predictions: DataFrame,
    metric: str,
    actual_col: str,
    predicted_col: str,
    baseline: Column,
    is_test_row: Column | bool = True,
) -> BacktestResult:
    """Compute and log the error of ``predicted_col`` and the baseline against ``actual_col``."""
    actual = col(actual_col).cast("double")
    loss = _LOSS_FUNCTIONS[metric]
    mean_losses = (
        avg(loss(pred.cast("double") - actual))
        for pred in (col(predicted_col), baseline)
    )
    count, *errors = (
        predictions.filter(lit(is_test_row)).agg(F.count("*"), *mean_losses).first()
    )
    _log.info(
        "%s on %d test rows: %s, against %s for the baseline", metric, count, *errors
    )
    return BacktestResult(predictions, metric, count, *errors)
