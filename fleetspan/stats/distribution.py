"""Histograms, kernel density estimates and empirical CDFs for a column of finite values."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fleetspan.functions.numbers import clamp
from fleetspan.runtime import materialize, create_local_df, repartition_across_cores
from fleetspan.stats.moments import overflow_safe_scale
from fleetspan.stats.running import with_cumulative_counts

DENSITY_POINTS = 200


@dataclass(frozen=True)
class ColumnStats:
    """A column's non-null count, minimum, maximum and sample standard deviation."""

    count: int
    low: float | None
    high: float | None
    deviation: float | None

    @property
    def width(self) -> float:
        """The range (maximum minus minimum), or 0 if the column has no values."""
        return self.high - self.low if self.count else 0.0


def compute_column_stats(df: DataFrame, *columns: str) -> list[ColumnStats]:
    """Compute each column's statistics, in one pass unless squaring the values could overflow."""
    agg_exprs = (
        struct(F.count(c), F.min(c), F.max(c), stddev_samp(c)) for c in columns
    )
    stats = []
    for column, (count, low, high, stddev) in zip(columns, df.agg(*agg_exprs).first()):
        if (scale := overflow_safe_scale(low, high)) > 1:
            stddev = df.agg(stddev_samp(col(column) / scale) * scale).first()[0]
        stats.append(ColumnStats(count, low, high, stddev))
    return stats


def choose_bin_count(stats: ColumnStats, interquartile_range: float) -> int:
    """Return the Freedman-Diaconis bin count, clamped between Sturges' count and 2 * sqrt(n)."""
    if not stats.width:
        return 1
    count, width = stats.count, stats.width
    bin_width = max(
        2 * interquartile_range / count ** (1 / 3), width / (2 * math.sqrt(count))
    )
    return math.ceil(width / min(bin_width, width / (math.log2(count) + 1)))


def histogram(df: DataFrame, column: str, stats: ColumnStats, bins: int) -> DataFrame:
    """Return the ``count`` per equal-width bin [``bin_lo``, ``bin_hi``), including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1.
    """
    spark = df.sparkSession
    if not stats.count:
        return create_local_df(
            spark, [], "bin int, bin_lo double, bin_hi double, count bigint"
        )
    margin = 0.0 if stats.width else 0.5
    low = stats.low - margin
    high = stats.high + margin
    bin_width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * bin_width)

    # Floating-point division can put a boundary value one bin off, so correct it against the edges.
    value = col(column)
    approx_bin = clamp(floor(try_divide(value - low, lit(bin_width))), 0, bins - 1)
    correction = (
        when(value < bin_edge(approx_bin), -1)
        .when(value >= bin_edge(approx_bin + 1), 1)
        .otherwise(0)
    )
    binned_df = df.filter(value.isNotNull()).select(
        least(approx_bin + correction, lit(bins - 1)), lit(1)
    )
    index = col("bin")
    return (
        spark.range(bins, numPartitions=1)
        .select(col("id").alias("bin"), lit(0).alias("count"))
        .union(binned_df)
        .groupBy(index.cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
        .select(
            "bin",
            bin_edge(index).alias("bin_lo"),
            bin_edge(index + 1).alias("bin_hi"),
            "count",
        )
    )


def kernel_density(
    df: DataFrame,
    column: str,
    stats: ColumnStats,
    bins: int,
    grid_size: int = DENSITY_POINTS,
) -> DataFrame:
    """Evaluate the exact Gaussian KDE with Scott's bandwidth on a uniform grid from min to max.

    ``scaled`` is the density scaled to overlay a histogram with ``bins`` bins. The result is empty
    for a constant or empty column. The kernel is evaluated once per distinct value, not per row.
    """
    if not stats.width:
        return create_local_df(
            df.sparkSession, [], "i int, x double, density double, scaled double"
        )
    bandwidth = stats.deviation * stats.count ** (-1 / 5)
    x = stats.low + col("i") * stats.width / (grid_size - 1)
    z = (x - col(column)) / bandwidth
    density = col("mass") / (stats.count * bandwidth * math.sqrt(math.tau))
    scaled = density * stats.count * stats.width / bins
    return (
        repartition_across_cores(
            df.select(column).dropna().groupBy(column).count(), column
        )
        .withColumn("i", explode(sequence(lit(0), lit(grid_size - 1))))
        .groupBy("i")
        .agg(F.sum(col("count") * exp(-0.5 * z * z)).alias("mass"))
        .select("i", x.alias("x"), density.alias("density"), scaled.alias("scaled"))
    )


def cumulative_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value's ``count``, ``cumulative`` count and ECDF (``proportion``)."""
    counts_df = materialize(df.select(column).dropna().groupBy(column).count())
    counts_df, totals = with_cumulative_counts(counts_df, column)
    counts_df = counts_df.withColumnRenamed("cumulative_count", "cumulative")
    return counts_df.withColumn("proportion", col("cumulative") / totals["count"])
