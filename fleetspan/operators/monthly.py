"""Session time per machine and calendar month, with top-N rankings and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    months_between,
    row_number,
)

from fleetspan.functions.epochs import (
    month_bounds,
    epoch_to_month_start,
    overlap_seconds,
)
from fleetspan.operators.ranking import DEFAULT_TOP_N


def aggregate_machine_months(pieces: DataFrame) -> DataFrame:
    """Sum ``active_seconds`` per machine and ``month_start``."""
    start, end = col("start_s"), col("end_s")
    # A session piece is at most a week long, so it can only overlap its start and end months.
    month_starts = array_distinct(
        array(epoch_to_month_start(start), epoch_to_month_start(end - 1))
    )
    seconds_in_month = overlap_seconds(start, end, *month_bounds(col("month_start")))
    return (
        pieces.withColumn("month_start", explode(month_starts))
        .groupBy("node_id", "month_start")
        .agg(F.sum(seconds_in_month).alias("active_seconds"))
    )


def rank_monthly_top_machines(
    monthly_activity: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each month's ``top_n`` machines by active time, breaking ties by lowest ``node_id``.

    Spark applies the limit in every task before the shuffle, so a month's machines are never all
    shuffled to a single partition.
    """
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("active_seconds"), "node_id"
    )
    month_start, month_end = month_bounds(col("month_start"))
    utilization = 100 * col("active_seconds") / (month_end - month_start)
    return (
        monthly_activity.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("month_start", "place", "node_id", "active_seconds")
        .withColumn("utilization_pct", utilization)
    )


def compute_cohort_retention(monthly_activity: DataFrame) -> DataFrame:
    """Compute monthly retention and active time, with cohorts defined by first active month."""
    months_since = months_between("month_start", "cohort_month").cast("int")
    # Every machine is active in its cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_machines").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("node_id"))
        )
        .groupBy("cohort_month", "month_start")
        .agg(
            count("*").alias("active_machines"),
            F.sum("active_seconds").alias("active_seconds"),
        )
        .select(
            "cohort_month",
            months_since.alias("months_since"),
            cohort_size.alias("cohort_machines"),
            "active_machines",
            "active_seconds",
            (col("active_machines") / cohort_size).alias("retention"),
        )
    )
