"""Ordering and top-k reports. Top-k queries shuffle only the top rows of each partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number

from fleetspan.functions.numbers import finite_or_null
from fleetspan.operators.enrichment import with_utilization

DEFAULT_TOP_N = 5


def _rank_top_n(df: DataFrame, sort_cols: list[Column], n: int) -> DataFrame:
    """Rank the top ``n`` rows. The limit runs first, so the window sees at most ``n`` rows."""
    rank = row_number().over(Window.orderBy(sort_cols))
    return df.orderBy(sort_cols).limit(n).select(rank.alias("place"), "*")


def _tie_breakers() -> list[Column]:
    return [asc_nulls_last("node_id"), asc_nulls_last("active_span_days")]


def order_by_machine(df: DataFrame) -> DataFrame:
    """Sort rows by machine id in ascending numeric order."""
    return df.orderBy("node_id")


def get_first_machines(profiles: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` machines with the lowest ids, matching the first rows of an export."""
    return order_by_machine(profiles).limit(n)


def get_top_by_utilization(profiles: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` machines by utilization. Ties go to the lower id, and nulls sort last."""
    df = with_utilization(profiles).select(
        "node_id", "utilization_pct", "active_span_days"
    )
    return _rank_top_n(df, [desc_nulls_last("utilization_pct"), *_tie_breakers()], n)


def get_top_by_hours(profiles: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` machines by active hours per day. Ties go to the lower id."""
    hours = finite_or_null(col("avg_hours_per_day")).alias("avg_hours_per_day")
    df = profiles.select("node_id", hours, "active_span_days")
    return _rank_top_n(df, [desc_nulls_last("avg_hours_per_day"), *_tie_breakers()], n)
