"""Sketch-based estimates and model predictions. Predictions log model and baseline error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetspan.models import capacity_forecast, early_qualification, next_day
from fleetspan.operators import sketches
from fleetspan.operators.daily import machine_days
from fleetspan.operators.sessions import build_session_pieces
from fleetspan.plans.dates import (
    EARLY_JOIN_CUTOFF_EPOCH,
    LAST_TWO_WEEKS_START_EPOCH,
    LAST_MONTH_RANGE,
)
from fleetspan.sources.tables import read_table


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_intervals")


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of lifespan and utilization."""
    return sketches.estimate_profile_percentiles(
        read_table(spark, data_dir, "saved_profiles")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration percentiles of up and down intervals for each month."""
    return sketches.estimate_duration_percentiles(_trace(spark, data_dir))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active machines for each day and its trailing week and month."""
    return sketches.estimate_active_machine_counts(_trace(spark, data_dir))


def approx_noisy_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: machines that account for at least 0.1% of the trace rows."""
    return sketches.find_heavy_hitters(_trace(spark, data_dir))


def predict_qualification(
    spark: SparkSession, data_dir: str, joined_before: int = EARLY_JOIN_CUTOFF_EPOCH
) -> DataFrame:
    """Predict each machine's probability of qualifying from its first 30 days."""
    trace_df = _trace(spark, data_dir)
    return early_qualification.predict_qualification(
        trace_df, joined_before
    ).predictions


def predict_next_day_activity(
    spark: SparkSession, data_dir: str, test_dates: tuple[date, date] = LAST_MONTH_RANGE
) -> DataFrame:
    """Predict, one day ahead, each machine's probability of an hour of uptime per test date."""
    machine_days_df = machine_days(build_session_pieces(_trace(spark, data_dir)))
    return next_day.predict_next_day(machine_days_df, *test_dates).predictions


def forecast_fleet_capacity(
    spark: SparkSession, data_dir: str, start: int = LAST_TWO_WEEKS_START_EPOCH
) -> DataFrame:
    """Return the forecast and actual number of machines up per hour over a two-week horizon."""
    session_pieces_df = build_session_pieces(_trace(spark, data_dir))
    return capacity_forecast.forecast_capacity(session_pieces_df, start).predictions
