"""Statistical tests for the differences between lifespan quartiles shown in the box plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetspan.functions.numbers import finite_or_null
from fleetspan.operators.enrichment import QUARTILE_LABELS, with_lifespan_quartile
from fleetspan.runtime import create_local_df
from fleetspan.stats.rank_tests import compare_groups

_COMPARISON_SCHEMA = (
    "quartile_a string, quartile_b string, machines_a bigint, machines_b bigint, "
    "superiority double, z double, ks_distance double"
)


def compare_lifespan_quartiles(profiles: DataFrame) -> DataFrame:
    """Return a ``GroupComparison`` of utilization per pair of quartiles, shorter lifespan first.

    Quartiles are computed over all machines with a span, before dropping those without a finite
    utilization. The result is empty if the fleet is too small for quartiles.

    Raises:
        ValueError: if tied spans produce duplicate quartile edges.
    """
    # Rank by hours: the order matches utilization, but rounding cannot introduce false ties.
    hours = finite_or_null(col("avg_hours_per_day"))
    quartile = col("lifespan_quartile")
    comparisons = compare_groups(
        with_lifespan_quartile(profiles), hours, quartile, QUARTILE_LABELS
    )
    return create_local_df(profiles.sparkSession, comparisons, _COMPARISON_SCHEMA)
