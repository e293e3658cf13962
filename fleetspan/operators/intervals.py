"""Filter a trace to valid intervals and truncate their timestamps to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from fleetspan.functions.numbers import is_within_limit

# States are compared as strings, so "01" and "1.0" match neither value.
ACTIVE_STATE = "1"
DOWN = "0"

# Timestamps more than this many seconds (about 317 years) from the Unix epoch are invalid.
MAX_ABS_TIMESTAMP = 1e10


def has_valid_times() -> Column:
    """Check that both timestamps are numbers within ``MAX_ABS_TIMESTAMP``; null if unknown."""
    return is_within_limit(col("start_time"), MAX_ABS_TIMESTAMP) & is_within_limit(
        col("end_time"), MAX_ABS_TIMESTAMP
    )


def is_valid_interval() -> Column:
    """Check that a row has a non-null ``node_id`` and valid timestamps."""
    return col("node_id").isNotNull() & has_valid_times()


def is_active() -> Column:
    """Check that ``event_type`` exactly matches ``ACTIVE_STATE``."""
    return col("event_type") == ACTIVE_STATE


def filter_active(df: DataFrame) -> DataFrame:
    """Return the active rows, including invalid ones."""
    return df.filter(is_active())


def build_duration_columns() -> dict[str, Column]:
    """Build column expressions for a valid interval's bounds and duration in whole seconds.

    Each bound is truncated toward zero before subtracting. For a reversed interval,
    ``signed_seconds`` is negative and ``active_seconds`` is 0.
    """
    start = col("start_time").try_cast("bigint")
    end = col("end_time").try_cast("bigint")
    return {
        "start_s": start,
        "end_s": end,
        "signed_seconds": end - start,
        "active_seconds": greatest(end - start, lit(0)),
    }


def with_durations(intervals: DataFrame) -> DataFrame:
    """Filter to valid intervals and add the columns from ``build_duration_columns``."""
    return intervals.filter(is_valid_interval()).withColumns(build_duration_columns())


def get_active_durations(intervals: DataFrame) -> DataFrame:
    """Return the valid, active intervals with their duration columns."""
    return with_durations(filter_active(intervals))


def get_active_ranges(intervals: DataFrame) -> DataFrame:
    """Return the non-empty ranges [``start_s``, ``end_s``) in which a machine was reported active."""
    return (
        get_active_durations(intervals)
        .filter(col("end_s") > col("start_s"))
        .select("node_id", "start_s", "end_s")
    )
