"""Tukey box plot statistics for a small, known set of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    first,
    greatest,
    least,
    when,
)

from fleetspan.runtime import create_local_df
from fleetspan.stats.quantiles import exact_quantiles

WHISKER_IQR_MULTIPLIER = 1.5


def with_boxplot_stats(
    df: DataFrame,
    by: str,
    groups: Sequence[str],
    column: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Keep rows in ``groups`` with a non-null value and add each group's exact quartiles.

    ``is_outlier`` flags values more than ``iqr_multiplier`` IQRs below ``q1`` or above ``q3``.
    """
    value = col(column)
    q1 = col("q1")
    q3 = col("q3")
    series = {group: when(col(by) == group, value) for group in groups}
    # One row per listed group, so it is safe to broadcast.
    quartiles_df = create_local_df(
        df.sparkSession,
        [
            (group, *quartiles)
            for group, quartiles in exact_quantiles(
                df, series, [0.25, 0.5, 0.75]
            ).items()
        ],
        f"{by} string, q1 double, median double, q3 double",
    )
    return (
        df.filter(value.isNotNull())
        .join(broadcast(quartiles_df), by)
        .withColumn(
            "is_outlier",
            ~value.between(
                q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
            ),
        )
    )


def summarize_boxplots(stats_df: DataFrame, by: str, column: str) -> DataFrame:
    """Aggregate the output of ``with_boxplot_stats`` to one row per group.

    Whiskers extend to the most extreme inliers, but never end inside the box.
    """
    inlier = when(~col("is_outlier"), col(column))
    return stats_df.groupBy(by).agg(
        count("*").alias("count"),
        *(first(name).alias(name) for name in ("q1", "median", "q3")),
        least(F.min(inlier), first("q1")).alias("whisker_lo"),
        greatest(F.max(inlier), first("q3")).alias("whisker_hi"),
        count_if("is_outlier").alias("outliers"),
    )
