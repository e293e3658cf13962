"""Data quality checks for exported profiles, and drift detection between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_subtract, when

from fleetspan.functions.epochs import DAY
from fleetspan.functions.numbers import finite_or_null
from fleetspan.functions.rows import explode_records
from fleetspan.runtime import materialize
from fleetspan.sources.profile_csv import parse_profile_lines
from fleetspan.sources.tables import PROFILE_COLUMNS
from fleetspan.stats.groups import with_group_aggregates

# The span is exported with two decimals, so it may differ this much from end minus start.
SPAN_TOLERANCE_DAYS = 0.01


def audit_profile_lines(lines: DataFrame) -> DataFrame:
    """Return one row per profile CSV line and failed check. Malformed lines skip the other checks."""
    is_readable = ~col("unreadable")
    hours = col("avg_hours_per_day")
    start = col("start_epoch")
    end = col("end_epoch")
    expected_span_days = (
        coalesce(try_subtract(end, start), end.cast("double") - start) / DAY
    )
    has_span_mismatch = (
        F.abs(col("active_span_days") - expected_span_days) > SPAN_TOLERANCE_DAYS
    )
    checks = {
        "missing_value": greatest(*(col(name).isNull() for name in PROFILE_COLUMNS)),
        "repeated_id": col("node_id").isNotNull()
        & (col("line_id") > col("first_line")),
        "impossible_hours": ~hours.between(0, 24),
        "bad_bounds": end <= start,
        "span_mismatch": (end > start) & has_span_mismatch,
    }
    check_results = [
        {"problem": name, "found": is_readable & check}
        for name, check in checks.items()
    ]
    check_results.append({"problem": "unreadable", "found": ~is_readable})

    parsed = parse_profile_lines(lines).withColumn(
        "node_id", when(is_readable, col("node_id"))
    )
    parsed = materialize(parsed.drop("line"))
    return (
        with_group_aggregates(
            parsed, ["node_id"], "line_id", first_line=(F.min, col("line_id"))
        )
        .select("line_id", explode_records(check_results), "file_name", "node_id")
        .filter("found")
        .drop("found")
    )


def compute_profile_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare daily hours between runs, marking machines in only one run as ``new`` or ``gone``."""
    hours = finite_or_null(col("avg_hours_per_day"))
    baseline_hours = baseline.select(
        "node_id", hours.alias("old_hours"), lit(True).alias("is_saved")
    )
    current_hours = current.select(
        "node_id", hours.alias("new_hours"), lit(True).alias("is_current")
    )
    status = (
        when(col("is_saved").isNull(), "new")
        .when(col("is_current").isNull(), "gone")
        .otherwise("both")
    )
    return baseline_hours.join(current_hours, "node_id", "full").select(
        "node_id",
        status.alias("status"),
        "old_hours",
        "new_hours",
        (col("new_hours") - col("old_hours")).alias("hours_change"),
    )
