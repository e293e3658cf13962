"""Aggregations for the report's distribution charts.

All operators take a profiles DataFrame. Statistics shared by several charts can be passed in
precomputed; otherwise they are computed on demand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, row_number, xxhash64

from fleetspan.functions.numbers import is_within_limit
from fleetspan.operators.enrichment import (
    QUARTILE_EDGES,
    QUARTILE_LABELS,
    WHOLE_FLEET_LABEL,
    with_lifespan_quartile,
    with_utilization,
)
from fleetspan.stats.boxplot import summarize_boxplots, with_boxplot_stats
from fleetspan.stats.distribution import (
    ColumnStats,
    choose_bin_count,
    cumulative_distribution,
    histogram,
    kernel_density,
    compute_column_stats,
)
from fleetspan.stats.quantiles import exact_median, exact_quantiles

UTILIZATION_BINS = 30
CHART_AXES = ("active_span_days", "utilization_pct")

# Values beyond this limit cannot be binned into a chart grid.
_MAX_CHART_VALUE = 1e9


def median_utilization(profiles: DataFrame) -> float | None:
    """Return the exact median utilization of the fleet."""
    return exact_median(with_utilization(profiles), "utilization_pct")


def axis_extents(profiles: DataFrame) -> dict[str, ColumnStats]:
    """Return column statistics for each of the ``CHART_AXES``."""
    return dict(
        zip(CHART_AXES, compute_column_stats(with_utilization(profiles), *CHART_AXES))
    )


def axis_quartiles(profiles: DataFrame) -> dict[str, list[float]]:
    """Return each axis's quantiles at ``QUARTILE_EDGES``, or an empty list if it has no values."""
    axis_columns = {axis: col(axis) for axis in CHART_AXES}
    quantiles = exact_quantiles(
        with_utilization(profiles), axis_columns, QUARTILE_EDGES
    )
    return {axis: quantiles.get(axis, []) for axis in CHART_AXES}


def compute_utilization_histogram(
    profiles: DataFrame,
    num_bins: int = UTILIZATION_BINS,
    extent: ColumnStats | None = None,
) -> DataFrame:
    """Count machines per equal-width utilization bin."""
    df = with_utilization(profiles)
    extent = extent or compute_column_stats(df, "utilization_pct")[0]
    return histogram(df, "utilization_pct", extent, num_bins).withColumnRenamed(
        "count", "machines"
    )


def compute_utilization_density(
    profiles: DataFrame,
    num_bins: int = UTILIZATION_BINS,
    extent: ColumnStats | None = None,
) -> DataFrame:
    """Compute the kernel density estimate to overlay on ``compute_utilization_histogram``."""
    df = with_utilization(profiles)
    extent = extent or compute_column_stats(df, "utilization_pct")[0]
    return kernel_density(df, "utilization_pct", extent, num_bins)


def compute_utilization_ecdf(profiles: DataFrame) -> DataFrame:
    """Compute the count and fraction of machines at or below each distinct utilization value."""
    ecdf = cumulative_distribution(with_utilization(profiles), "utilization_pct")
    return ecdf.withColumnsRenamed(
        {"count": "machines", "cumulative": "cumulative_machines"}
    )


def compute_lifespan_boxplots(
    profiles: DataFrame, span_quartiles: list[float] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return utilization box plot summaries per lifespan quartile, and one point per machine."""
    with_stats = with_boxplot_stats(
        with_lifespan_quartile(with_utilization(profiles), span_quartiles),
        by="lifespan_quartile",
        groups=[*QUARTILE_LABELS, WHOLE_FLEET_LABEL],
        column="utilization_pct",
    )
    summaries = summarize_boxplots(with_stats, "lifespan_quartile", "utilization_pct")
    points = with_stats.select(
        "node_id", "lifespan_quartile", "utilization_pct", "is_outlier"
    )
    return summaries.withColumnRenamed("count", "machines"), points


def compute_marginal_distributions(
    profiles: DataFrame,
    extents: dict[str, ColumnStats] | None = None,
    quartiles: dict[str, list[float]] | None = None,
    density: DataFrame | None = None,
) -> DataFrame:
    """Compute an automatically binned histogram and a density curve for span and for utilization.

    If given, ``density`` must come from ``compute_utilization_density`` with the default bin count.
    """
    df = with_utilization(profiles)
    quartiles = quartiles or axis_quartiles(profiles)
    series_dfs = []
    for axis, extent in (extents or axis_extents(profiles)).items():
        q1, q3 = quartiles[axis][1::2] or (0.0, 0.0)
        num_bins = choose_bin_count(extent, q3 - q1)
        hist = histogram(df, axis, extent, num_bins)
        if axis == "utilization_pct" and density is not None:
            kde = density.withColumn(
                "scaled", col("scaled") * UTILIZATION_BINS / num_bins
            )
        else:
            kde = kernel_density(df, axis, extent, num_bins)
        series_dfs.append(
            hist.select(lit(axis), lit("histogram"), "bin", "bin_lo", "count")
        )
        series_dfs.append(kde.select(lit(axis), lit("density"), "i", "x", "scaled"))
    return reduce(DataFrame.union, series_dfs).toDF("feature", "kind", "i", "x", "y")


def _filter_plottable(profiles: DataFrame) -> DataFrame:
    span = col("active_span_days")
    hours = col("avg_hours_per_day")
    return profiles.filter(
        is_within_limit(span, _MAX_CHART_VALUE)
        & is_within_limit(hours, _MAX_CHART_VALUE)
    )


def compute_span_hours_grid(profiles: DataFrame, days_per_cell: int = 30) -> DataFrame:
    """Count machines by span bin and whole daily hours, for fleets too large for a scatter plot."""
    cell_counts = (
        _filter_plottable(profiles)
        .groupBy(
            floor(col("active_span_days") / days_per_cell).alias("span_bin"),
            floor("avg_hours_per_day").alias("hours_bin"),
        )
        .agg(count("*").alias("machines"))
    )
    machine_count = col("machines")
    span_totals = cell_counts.groupBy("span_bin").agg(
        F.sum(machine_count).alias("in_span")
    )
    return cell_counts.join(span_totals, "span_bin").select(
        *cell_counts.columns,
        (machine_count / cell_counts.agg(F.sum(machine_count)).scalar()).alias(
            "fleet_share"
        ),
        (machine_count / col("in_span")).alias("span_share"),
    )


def sample_scatter_points(
    profiles: DataFrame,
    samples_per_band: int = 200,
    days_per_band: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Draw a sample stratified by span band; ``weight`` is the number of machines a row represents.

    Each band is sampled uniformly by taking the lowest seeded hashes, so the result does not depend
    on row order. Spark applies the per-band limit in every task before the shuffle.
    """
    banded = with_utilization(_filter_plottable(profiles)).select(
        "node_id",
        floor(col("active_span_days") / days_per_band).alias("span_band"),
        "active_span_days",
        "utilization_pct",
    )
    sample_window = Window.partitionBy("span_band").orderBy(
        xxhash64(lit(seed), "node_id"), "node_id"
    )
    band_size = col("count")
    return (
        banded.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= samples_per_band)
        .join(banded.groupBy("span_band").count(), "span_band")
        .select(
            *banded.columns,
            (band_size / least(band_size, lit(samples_per_band))).alias("weight"),
        )
    )
