"""Identify reliable machines using minimum lifespan and daily uptime thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from fleetspan.functions.epochs import DAY, HOUR
from fleetspan.functions.numbers import integer_divide
from fleetspan.functions.rows import explode_records
from fleetspan.operators.activity import (
    compute_all_machine_activity,
    compute_machine_activity,
    to_profiles,
)
from fleetspan.operators.enrichment import with_utilization
from fleetspan.operators.ranking import DEFAULT_TOP_N, get_top_by_hours
from fleetspan.runtime import materialize, create_local_df
from fleetspan.stats.quantiles import exact_quantiles
from fleetspan.stats.regression import slope_agg


@dataclass(frozen=True)
class QualificationRule:
    """Minimum span and minimum average daily uptime, both compared in whole seconds.

    Rounded hours or floating-point ratios would misclassify machines exactly at a threshold.
    """

    min_days: int = 300
    min_seconds_per_day: int = HOUR

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 0 or value != int(value):
                raise ValueError(
                    f"{name} must be a whole number of at least 0, not {value}"
                )

    def long_enough(self) -> Column:
        """Check that ``span_seconds`` meets the minimum span."""
        return col("span_seconds") >= int(self.min_days) * DAY

    def active_enough(self) -> Column:
        """Check that ``active_seconds`` meets the minimum daily average over ``span_seconds``."""
        required_seconds = integer_divide(
            col("span_seconds") * int(self.min_seconds_per_day) + (DAY - 1), DAY
        )
        return col("active_seconds") >= required_seconds

    def is_met(self) -> Column:
        """Check that an activity row meets both thresholds."""
        return self.long_enough() & self.active_enough()


DEFAULT_RULE = QualificationRule()

SWEEP_DAYS = (30, 100, 200, 300, 365, 500)
SWEEP_HOURS = (1, 2, 4, 8, 12, 20, 23)


def qualified_machines(
    intervals: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Return the profiles of machines that meet the rule (default: 300 days and one hour per day)."""
    return to_profiles(compute_machine_activity(intervals).filter(rule.is_met()))


def get_top_qualified(
    intervals: DataFrame,
    rule: QualificationRule = DEFAULT_RULE,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the ``top_n`` qualified machines by hours per day, with the total qualified count."""
    qualified = materialize(qualified_machines(intervals, rule))
    qualified_count = qualified.agg(count("*")).scalar()
    return get_top_by_hours(qualified, top_n).withColumn(
        "qualified_machines", qualified_count
    )


def compute_qualification_funnel(
    intervals: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Count all machines in the trace by their first failed check, or as qualified if none fails."""
    conditions = {
        "no_active_rows": col("interval_count") == 0,
        "no_span": col("span_seconds") <= 0,
        "short_span": ~rule.long_enough(),
        "low_average": ~rule.active_enough(),
        "qualified": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    counts = compute_all_machine_activity(intervals).agg(
        count("*").alias("fleet"),
        *(count_if(outcome == name).alias(name) for name in conditions),
    )
    records = (
        {"outcome": name, "machines": col(name), "share": try_divide(name, "fleet")}
        for name in conditions
    )
    return counts.select(explode_records(records))


def sweep_thresholds(
    intervals: DataFrame,
    day_thresholds: Sequence[int] = SWEEP_DAYS,
    hour_thresholds: Sequence[int] = SWEEP_HOURS,
) -> DataFrame:
    """Count qualifying machines and sum their active time for each pair of thresholds."""
    span_checks = explode_records(
        {"min_days": d, "is_long": QualificationRule(min_days=d).long_enough()}
        for d in day_thresholds
    )
    uptime_checks = explode_records(
        {
            "min_hours": h,
            "is_active": QualificationRule(
                min_seconds_per_day=h * HOUR
            ).active_enough(),
        }
        for h in hour_thresholds
    )
    qualified = (
        compute_machine_activity(intervals)
        .select("active_seconds", "span_seconds", span_checks)
        .filter("is_long")
        .select("min_days", "active_seconds", uptime_checks)
        .filter("is_active")
        .select("min_days", "min_hours", lit(1).alias("machines"), "active_seconds")
    )
    zero_filled_grid = create_local_df(
        intervals.sparkSession,
        [(d, h, 0, 0) for d, h in product(day_thresholds, hour_thresholds)],
        "min_days int, min_hours int, machines bigint, active_seconds bigint",
    )
    return (
        qualified.unionByName(zero_filled_grid)
        .groupBy("min_days", "min_hours")
        .agg(
            F.sum("machines").alias("machines"),
            F.sum("active_seconds").alias("active_seconds"),
        )
    )


def summarize_by_qualification(
    intervals: DataFrame, rule: QualificationRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the report's summary statistics separately for qualified and unqualified machines."""
    activity = compute_machine_activity(intervals).withColumn(
        "qualified", rule.is_met()
    )
    profiles = materialize(with_utilization(to_profiles(activity, "qualified")))
    series = {
        (column, is_qualified): when(col("qualified") == is_qualified, col(column))
        for column in ("utilization_pct", "active_span_days")
        for is_qualified in (True, False)
    }
    medians = {
        key: value for key, (value,) in exact_quantiles(profiles, series, [0.5]).items()
    }

    def get_group_median(column: str) -> Column:
        qualified_median = medians.get((column, True))
        unqualified_median = medians.get((column, False))
        return (
            when(col("qualified"), qualified_median)
            .otherwise(unqualified_median)
            .cast("double")
        )

    return profiles.groupBy("qualified").agg(
        count("*").alias("machines"),
        avg("utilization_pct").alias("mean_utilization"),
        get_group_median("utilization_pct").alias("median_utilization"),
        get_group_median("active_span_days").alias("median_span_days"),
        slope_agg("active_span_days", "utilization_pct").alias("slope"),
    )
