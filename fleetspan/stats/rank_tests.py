"""Exact two-sample rank statistics for every pair of a small number of groups.

The statistics are defined over all pairs of rows, but depend only on each group's value counts.
Values are therefore counted once, and the cumulative counts are reused for all comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from fleetspan.runtime import materialize
from fleetspan.stats.running import with_cumulative_counts


class GroupComparison(NamedTuple):
    """Rank statistics comparing the values of group ``b`` with those of group ``a``.

    Attributes:
        superiority: the probability that a value in ``b`` exceeds one in ``a``. Ties count as half.
        z: the Mann-Whitney z-score, with tie correction but no continuity correction. None if all
            values are tied.
        ks_distance: the Kolmogorov-Smirnov statistic, the maximum distance between the groups'
            empirical CDFs.
    """

    a: str
    b: str
    size_a: int
    size_b: int
    superiority: float
    z: float | None
    ks_distance: float


def _rank_test_sums(a: str, b: str, sizes: dict[str, int]) -> Column:
    """Aggregate 2U and the sum of cubed tie counts, both as exact decimals, and the KS distance."""
    count_a, count_b = (col(name).cast("decimal(38, 0)") for name in (a, b))
    cum_a = col(f"cumulative_{a}")
    cum_b = col(f"cumulative_{b}")
    ties = count_a + count_b
    cdf_diff = F.abs(cum_a / sizes[a] - cum_b / sizes[b])
    return struct(
        F.sum(count_b * (2 * cum_a - count_a)),
        F.sum(ties * ties * ties),
        F.max(cdf_diff),
    )


def compare_groups(
    df: DataFrame, value: Column, group: Column, labels: Sequence[str]
) -> list[GroupComparison]:
    """Compare each pair of ``labels`` in order, skipping groups with no non-null values."""
    label_by_column = {f"group{i}": label for i, label in enumerate(labels)}
    counts_df = materialize(
        df.filter(value.isNotNull())
        .groupBy(value.alias("value"))
        .agg(
            *(
                count_if(group == label).alias(name)
                for name, label in label_by_column.items()
            )
        )
    )
    counts_df, sizes = with_cumulative_counts(counts_df, "value")
    pairs = list(combinations(filter(sizes.get, label_by_column), 2))
    sums = (
        counts_df.agg(*(_rank_test_sums(a, b, sizes) for a, b in pairs)).first()
        if pairs
        else ()
    )

    comparisons = []
    for (a, b), (twice_u, cubed_ties, ks_distance) in zip(pairs, sums):
        pair_count = sizes[a] * sizes[b]
        n = sizes[a] + sizes[b]
        variance = pair_count * (n**3 - int(cubed_ties)) / (12 * n * (n - 1))
        z = (int(twice_u) - pair_count) / 2 / math.sqrt(variance) if variance else None
        stats = sizes[a], sizes[b], int(twice_u) / (2 * pair_count), z, ks_distance
        comparisons.append(
            GroupComparison(label_by_column[a], label_by_column[b], *stats)
        )
    return comparisons
