"""Exact quantiles by iterative histogram refinement, without a sort.

Spark's ``percentile`` collects every distinct value in one task. Here each pass counts values into
a fixed number of bins, and the next pass refines only the bins that contain a target rank. Two or
three passes are enough for billions of values, and only bin counts are ever shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, floor, posexplode

from fleetspan.functions.numbers import is_finite
from fleetspan.runtime import create_local_df

_BINS = 1024


@dataclass(frozen=True)
class _RankRange:
    """The value bounds of one series over the zero-based ranks ``first`` to ``last``, inclusive."""

    series: int
    first: int
    last: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the range's bounds do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def exact_quantiles(
    df: DataFrame, series: Mapping[Hashable, Column], probabilities: Sequence[float]
) -> dict[Hashable, list[float]]:
    """Compute quantiles of several columns, interpolating linearly at rank ``p * (n - 1)``.

    Null, NaN and infinite values are ignored, and a series with no values is omitted from the
    result. To handle a few groups at once, pass one ``when(group, value)`` column per group.
    """
    names, value = list(series), col("value")
    series_array = array(*series.values()).cast("array<double>")
    values_df = df.select(posexplode(series_array).alias("series", "value")).filter(
        is_finite(value)
    )
    positions, target_ranges = {}, {}
    for index, count, low, high in (
        values_df.groupBy("series").agg(*_count_min_max_aggs()).collect()
    ):
        positions[index] = [p * (count - 1) for p in probabilities]
        for rank in {
            round_fn(position)
            for position in positions[index]
            for round_fn in (math.floor, math.ceil)
        }:
            target_ranges[index, rank] = _RankRange(index, 0, count - 1, low, high)

    while unresolved := {
        key: r for key, r in target_ranges.items() if r.value_at(key[1]) is None
    }:
        subranges = _subdivide_ranges(
            values_df, list(dict.fromkeys(unresolved.values()))
        )
        for (index, rank), rank_range in unresolved.items():
            insertion_point = bisect_right(
                subranges[rank_range], rank, key=lambda subrange: subrange.first
            )
            target_ranges[index, rank] = subranges[rank_range][insertion_point - 1]

    def interpolate(index: int, position: float) -> float:
        lower, upper = (
            target_ranges[index, r].value_at(r)
            for r in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position - math.floor(position))

    return {
        names[i]: [interpolate(i, position) for position in positions[i]]
        for i in positions
    }


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of a column's finite values, or None if it has none."""
    return exact_quantiles(df, {column: col(column)}, [0.5]).get(column, [None])[0]


def _count_min_max_aggs() -> list[Column]:
    return [F.count("*"), F.min("value"), F.max("value")]


def _subdivide_ranges(
    values_df: DataFrame, ranges: list[_RankRange]
) -> dict[_RankRange, list[_RankRange]]:
    """Split every range into at most ``_BINS + 1`` consecutive subranges in a single pass.

    There are at most two ranges per series and probability, so their bounds are safe to broadcast.
    """
    # Scale by 0.5 when the width of a range between two extreme values would overflow.
    bounds_df = create_local_df(
        values_df.sparkSession,
        [
            (index, r.series, r.low, r.high, 0.5 if math.isinf(r.high - r.low) else 1.0)
            for index, r in enumerate(ranges)
        ],
        "stretch int, series int, low double, high double, scale double",
    )
    value, low, high = (col(name) * col("scale") for name in ("value", "low", "high"))
    bins = (
        values_df.join(broadcast(bounds_df), "series")
        .filter("value BETWEEN low AND high")
        .groupBy("stretch", floor((value - low) / (high - low) * _BINS))
        .agg(*_count_min_max_aggs())
        .collect()
    )
    subranges = defaultdict(list)
    for index, _, count, bin_min, bin_max in sorted(bins):
        parent = ranges[index]
        first_rank = (
            subranges[parent][-1].last + 1 if subranges[parent] else parent.first
        )
        subranges[parent].append(
            _RankRange(
                parent.series, first_rank, first_rank + count - 1, bin_min, bin_max
            )
        )
    return subranges
