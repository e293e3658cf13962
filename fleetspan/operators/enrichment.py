"""Derived profile columns used by the fleet report.

NaN and infinite values are treated as missing: they become null, as do values derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fleetspan.functions.epochs import DAY
from fleetspan.functions.numbers import finite_or_null
from fleetspan.stats.quantiles import exact_quantiles

# Lifespan labels from shortest to longest, and the fallback for fleets too small for quartiles.
QUARTILE_LABELS = ("Q1 (Curto)", "Q2 (Médio)", "Q3 (Longo)", "Q4 (Muito Longo)")
WHOLE_FLEET_LABEL = "Geral"

QUARTILE_EDGES = (0.0, 0.25, 0.5, 0.75, 1.0)


def with_utilization(profiles: DataFrame) -> DataFrame:
    """Add ``utilization_pct``, the percentage of the day a machine is active (not capped at 100)."""
    return profiles.withColumns(
        {
            "active_span_days": finite_or_null(col("active_span_days")),
            "utilization_pct": finite_or_null(col("avg_hours_per_day") / 24 * 100),
        }
    )


def with_start_offset(profiles: DataFrame) -> DataFrame:
    """Add ``start_day_offset``, the fractional days since the fleet's earliest start."""
    start = col("start_epoch").cast("double")
    earliest_start = profiles.agg(F.min(start)).first()[0]
    return profiles.withColumn("start_day_offset", (start - lit(earliest_start)) / DAY)


def with_lifespan_quartile(
    profiles: DataFrame, edges: Sequence[float] | None = None
) -> DataFrame:
    """Add ``lifespan_quartile`` by binning machines at the exact quartiles of their spans.

    Bins are right-closed, so equal spans share a label and group sizes can differ. Pass ``edges``
    to reuse precomputed span quantiles at ``QUARTILE_EDGES``.

    Raises:
        ValueError: if tied spans produce duplicate bin edges.
    """
    num_bins = len(QUARTILE_LABELS)
    if len(profiles.select("active_span_days").take(num_bins)) < num_bins:
        return profiles.withColumn("lifespan_quartile", lit(WHOLE_FLEET_LABEL))

    span = finite_or_null(col("active_span_days"))
    if edges is None:
        edges = exact_quantiles(profiles, {"span": span}, QUARTILE_EDGES).get(
            "span", []
        )
    if len(set(edges)) < len(edges):
        raise ValueError(
            f"lifespan quartile edges must all differ, but they are {edges}"
        )
    label_exprs = [
        when(span <= edge, label) for edge, label in zip(edges[1:], QUARTILE_LABELS)
    ]
    return profiles.withColumn(
        "lifespan_quartile", coalesce(*label_exprs, lit(None).cast("string"))
    )


def enrich_profiles(profiles: DataFrame) -> DataFrame:
    """Add the utilization, start day offset and lifespan quartile columns."""
    return with_lifespan_quartile(with_start_offset(with_utilization(profiles)))
