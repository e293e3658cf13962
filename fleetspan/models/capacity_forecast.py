"""Forecasting the number of machines up in each hour of the coming weeks.

Spark reduces the trace to one number per hour, so the model's input grows with the trace's years
and not with the size of the fleet.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetspan.functions.epochs import HOUR, HOURS_PER_WEEK, WEEK
from fleetspan.models.backtest import (
    ABSOLUTE_ERROR,
    BacktestResult,
    evaluate_predictions,
)
from fleetspan.operators.capacity import compute_hourly_totals
from fleetspan.runtime import create_local_df

_LOOKBACK_WEEKS = (1, 3, 5, 8, 12)
_LEVEL_WEIGHTS = (0.0, 0.5, 1.0)


def _project_seasonal_median(
    history: np.ndarray, lookback_weeks: int, level_weight: float
) -> np.ndarray:
    """Return the per-hour median of recent weeks, shifted by the last week's weighted deviation.

    Using medians keeps a one-off outage from being repeated in the forecast.
    """
    seasonal_median = np.median(history[-lookback_weeks:], axis=0)
    return np.maximum(
        seasonal_median + level_weight * np.median(history[-1] - seasonal_median), 0.0
    )


def _forecast_week(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast one week using the hyperparameters with the lowest rolling-origin backtest error."""
    # Skip origins after a long idle gap, such as between unset-clock timestamps and the real trace,
    # where all hyperparameters forecast 0.
    recent_activity = np.convolve(history.any(axis=1), np.ones(max(_LOOKBACK_WEEKS)))
    origins = 1 + np.flatnonzero(recent_activity[: len(history) - 1])

    def compute_backtest_error(params: tuple[int, float]) -> float:
        return sum(
            np.abs(
                history[origin : origin + horizon]
                - _project_seasonal_median(history[:origin], *params)
            ).sum()
            for origin in origins
        )

    return _project_seasonal_median(
        history,
        *min(product(_LOOKBACK_WEEKS, _LEVEL_WEIGHTS), key=compute_backtest_error),
    )


def forecast_capacity(pieces: DataFrame, start: int, weeks: int = 2) -> BacktestResult:
    """Return the ``actual``, ``baseline`` and ``forecast`` mean machines up per hour from epoch ``start``.

    The model is fitted only on data before ``start``. The baseline repeats the preceding week.
    """
    if start % HOUR:
        raise ValueError(f"a forecast must start on a full hour, not at {start}")
    end = start + weeks * WEEK
    hourly_totals = (
        compute_hourly_totals(pieces)
        .filter(col("hour_epoch") < end)
        .select("hour_epoch", "active_seconds")
        .toArrow()
    )
    hour_indices = (hourly_totals["hour_epoch"].to_numpy() - start) // HOUR
    history_weeks = -(hour_indices.min(initial=-1) // HOURS_PER_WEEK)
    capacity = np.zeros((history_weeks + weeks, HOURS_PER_WEEK))
    hour_indices = hour_indices + history_weeks * HOURS_PER_WEEK
    capacity.flat[hour_indices] = hourly_totals["active_seconds"].to_numpy() / HOUR

    history = capacity[:history_weeks]
    actual = capacity[history_weeks:].ravel()
    baseline, forecast = np.tile([history[-1], _forecast_week(history, weeks)], weeks)
    predictions = create_local_df(
        pieces.sparkSession,
        zip(range(start, end, HOUR), actual, baseline, forecast),
        "hour_epoch bigint, actual double, baseline double, forecast double",
    )
    return evaluate_predictions(
        predictions, ABSOLUTE_ERROR, "actual", "forecast", col("baseline")
    )
