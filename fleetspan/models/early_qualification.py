"""Predict whether a machine will qualify from its first days of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, least, lit, log1p, when

from fleetspan.functions.epochs import DAY, WEEK, period_index, overlapping_periods
from fleetspan.models.backtest import (
    SQUARED_ERROR,
    BacktestResult,
    evaluate_predictions,
)
from fleetspan.models.logistic import fit_logistic_regression
from fleetspan.operators.activity import compute_machine_activity
from fleetspan.operators.daily import machine_days
from fleetspan.operators.intervals import get_active_ranges
from fleetspan.operators.qualification import DEFAULT_RULE, QualificationRule
from fleetspan.operators.sessions import sessionize_ranges
from fleetspan.runtime import materialize

# Machines whose id is a multiple of this value are held out as the test set.
HOLDOUT_MODULUS = 5


def compute_early_features(
    intervals: DataFrame, machines: DataFrame, observed_days: int
) -> DataFrame:
    """Compute per-machine features using only the first ``observed_days`` after ``start_epoch``."""
    start_epoch = col("start_epoch")
    horizon = observed_days * DAY
    # Deduplicating start times and adding the week to the join key avoids skew from busy machines.
    first_weeks = machines.select(
        "node_id",
        start_epoch,
        explode(overlapping_periods(start_epoch, start_epoch + horizon, WEEK)).alias(
            "week"
        ),
    )
    relative_ranges = (
        get_active_ranges(intervals)
        .groupBy("node_id", "start_s")
        .agg(F.max("end_s").alias("end_s"))
        .withColumn("week", period_index(col("start_s"), WEEK))
        .join(first_weeks, ["node_id", "week"])
        .select(
            "node_id",
            (col("start_s") - start_epoch).alias("start_s"),
            least(col("end_s") - start_epoch, lit(horizon)).alias("end_s"),
        )
        .filter(col("start_s") < horizon)
    )
    last_week_seconds = when(col("day") >= observed_days - 7, col("active_seconds"))
    return (
        machine_days(sessionize_ranges(relative_ranges))
        .groupBy("node_id")
        .agg(
            F.sum("active_seconds").alias("seconds"),
            F.sum(last_week_seconds).alias("recent_seconds"),
            F.sum("sessions_started").alias("sessions"),
            count("*").alias("days_up"),
            F.max("end_s").alias("last_up"),
        )
    )


def predict_qualification(
    intervals: DataFrame,
    joined_before: int,
    observed_days: int = 30,
    rule: QualificationRule = DEFAULT_RULE,
) -> BacktestResult:
    """Predict the ``probability`` of qualifying for each machine that joined early enough to qualify.

    The baseline always predicts the qualification rate of the training set.
    """
    machines = materialize(
        compute_machine_activity(intervals)
        .filter(col("start_epoch") < joined_before)
        .select(
            "node_id",
            (col("node_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            rule.is_met().alias("qualified"),
            "start_epoch",
        )
    )
    early_intervals = intervals.filter(
        col("start_time") < joined_before + observed_days * DAY
    )
    early_features = compute_early_features(early_intervals, machines, observed_days)
    examples = materialize(machines.join(early_features, "node_id", "left").fillna(0))

    daily_seconds = col("seconds") / observed_days
    idle_days = observed_days - col("last_up") / DAY
    features = [
        daily_seconds / DAY,
        log1p(daily_seconds),
        least(daily_seconds, lit(2 * rule.min_seconds_per_day)),
        log1p("recent_seconds"),
        log1p("sessions"),
        col("days_up"),
        idle_days,
        log1p(idle_days),
    ]
    train_df = examples.filter(~col("held_out"))
    qualified = col("qualified")
    probability = fit_logistic_regression(train_df, features, qualified)
    base_rate = lit(train_df.agg(avg(qualified.cast("double"))).first()[0])
    predictions = examples.select(
        "node_id", "held_out", qualified, probability.alias("probability")
    )
    return evaluate_predictions(
        predictions,
        SQUARED_ERROR,
        "qualified",
        "probability",
        base_rate,
        col("held_out"),
    )
