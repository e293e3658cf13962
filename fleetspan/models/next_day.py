"""Predict whether a machine will be up for at least an hour on the next day."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    explode,
    length,
    lit,
    log,
    sequence,
    when,
)

from fleetspan.functions.bits import select_bits, shift_left, shift_right, single_bit
from fleetspan.functions.epochs import (
    DAY,
    HOUR,
    epoch_day_to_date,
    epoch_day_to_weekday,
)
from fleetspan.models.backtest import (
    SQUARED_ERROR,
    BacktestResult,
    evaluate_predictions,
)
from fleetspan.models.logistic import fit_logistic_regression
from fleetspan.operators.sessions import WEEK_KEYS
from fleetspan.runtime import repartition_by_input_size, materialize

_HISTORY_WEEKS = 4
_HISTORY_DAYS = 7 * _HISTORY_WEEKS
_YESTERDAY_BIT = _HISTORY_DAYS - 1
_MONDAY, _SATURDAY = 1, 6


def _build_weekly_bitmasks(daily_activity: DataFrame, min_seconds: int) -> DataFrame:
    """Build three day bitmasks per machine and week, covering that week and the previous four.

    The lowest bit is the oldest day. Bitmasks avoid both rows for idle days and a window function
    to look up each day's history.
    """
    conditions = {
        "seen": lit(True),
        "active": col("active_seconds") >= min_seconds,
        "up_at_midnight": col("end_s") == (col("day") + 1) * DAY,
    }
    bit = single_bit(col("day") - 7 * col("week"))
    offset = 7 * (_HISTORY_WEEKS - col("ahead"))
    masks = (
        bit_or(when(cond, bit).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    )
    return (
        repartition_by_input_size(
            daily_activity.groupBy(WEEK_KEYS).agg(*masks), "node_id"
        )
        .withColumn("ahead", explode(sequence(lit(0), lit(_HISTORY_WEEKS))))
        .groupBy("node_id", (col("week") + col("ahead")).alias("week"))
        .agg(
            *(bit_or(shift_left(col(name), offset)).alias(name) for name in conditions)
        )
    )


def _build_base_features() -> dict[str, Column]:
    """Build the low-cardinality features that are available at the start of the target day."""
    active = col("active")
    history = range(_HISTORY_DAYS)
    days_since_seen = (
        _HISTORY_DAYS + 1 - length(F.bin(select_bits(col("seen"), history)))
    )
    return {
        "yesterday": bit_get(active, lit(_YESTERDAY_BIT)),
        "still_up": bit_get("up_at_midnight", lit(_YESTERDAY_BIT)),
        "last_week": bit_count(select_bits(active, history[-7:])),
        "last_month": bit_count(select_bits(active, history)),
        "same_weekdays": bit_count(select_bits(active, history[::7])),
        "days_since_seen": days_since_seen,
        "weekday": epoch_day_to_weekday(col("day")),
    }


def _build_examples(masks: DataFrame, base_features: dict[str, Column]) -> DataFrame:
    """Build one labeled row per date and machine with session time in the preceding 28 days."""
    position = col("position")
    aligned_masks = {
        name: shift_right(col(name), position)
        for name in masks.drop(*WEEK_KEYS).columns
    }
    return (
        masks.withColumn("position", explode(sequence(lit(0), lit(6))))
        .withColumns({**aligned_masks, "day": 7 * col("week") + position})
        .filter(select_bits(col("seen"), range(_HISTORY_DAYS)) != 0)
        .select(
            "node_id",
            epoch_day_to_date(col("day")).alias("target_date"),
            (bit_get("active", lit(_HISTORY_DAYS)) == 1).alias("was_active"),
            *(feature.alias(name) for name, feature in base_features.items()),
        )
    )


def _build_model_features() -> list[Column]:
    weekday = col("weekday")
    yesterday = col("yesterday")
    is_weekend = (weekday >= _SATURDAY).cast("int")
    is_weekend_transition = weekday.isin(_MONDAY, _SATURDAY).cast("int")
    return [
        *map(
            col, ("yesterday", "still_up", "last_week", "last_month", "same_weekdays")
        ),
        log("days_since_seen"),
        col("days_since_seen"),
        is_weekend,
        is_weekend * col("same_weekdays"),
        is_weekend_transition,
        is_weekend_transition * yesterday,
    ]


def predict_next_day(
    daily_activity: DataFrame,
    test_from: date,
    test_until: date,
    min_seconds: int = HOUR,
) -> BacktestResult:
    """Predict the ``probability`` of at least ``min_seconds`` of uptime per date in [test_from, test_until).

    ``daily_activity`` comes from ``daily.machine_days``. The model trains on all earlier dates,
    pre-aggregated into counts by label and features so that MLlib iterates over a table of bounded
    size. The baseline repeats the previous day's outcome.
    """
    base_features = _build_base_features()
    examples = _build_examples(
        materialize(_build_weekly_bitmasks(daily_activity, min_seconds)), base_features
    )
    target_date = col("target_date")
    label = col("was_active")
    train_df = (
        examples.filter(target_date < test_from).groupBy(label, *base_features).count()
    )
    probability = fit_logistic_regression(
        train_df, _build_model_features(), label, weight=col("count")
    )
    test_df = examples.filter((target_date >= test_from) & (target_date < test_until))
    predictions = test_df.withColumn("probability", probability)
    result = evaluate_predictions(
        predictions, SQUARED_ERROR, "was_active", "probability", col("yesterday")
    )
    return replace(result, predictions=predictions.drop(*base_features))
