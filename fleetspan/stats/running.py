"""Running totals and ranks that avoid sorting a whole table or group in a single task.

Rows are range-partitioned into slices. Each slice is sorted independently, and its results are
offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from fleetspan.functions.frames import preceding_rows_frame
from fleetspan.stats.slices import find_splits, with_slice_id


def _slice_totals(
    sliced_df: DataFrame, order: str, weight: Column, by: Sequence[str]
) -> DataFrame:
    """Compute the total weight, preceding weight and all-tied flag for each group and slice."""
    preceding_window = preceding_rows_frame(Window.partitionBy(*by).orderBy("_slice"))
    return (
        sliced_df.groupBy(*by, "_slice")
        .agg(
            F.sum(weight).alias("_total"),
            (F.min(order) == F.max(order)).alias("_is_tied"),
        )
        .withColumn("_offset", zeroifnull(F.sum("_total").over(preceding_window)))
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    order: str,
    weight: Column | int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the group's sum of ``weight`` up to and including this row's ``order``.

    With the default weight and unique ``order`` values, this is a 1-based row number. ``order``
    must be numeric, and neither it nor the ``by`` columns may be null.
    """
    sliced_df = with_slice_id(rows, order, *find_splits(rows, [order]))
    keys, weight = [*by, "_slice"], lit(weight)
    running_total = col("_offset") + F.sum(weight).over(
        Window.partitionBy(keys).orderBy(order)
    )
    return sliced_df.join(_slice_totals(sliced_df, order, weight, by), keys).select(
        *rows.columns, running_total.alias(name)
    )


def with_cumulative_counts(
    counts_df: DataFrame, order: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``cumulative_<name>`` for each column except ``order``, and also return column totals.

    ``counts_df`` has one row per distinct non-null ``order``. It is read three times, so it should
    be materialized. The slice totals are collected to the driver, and ``slices.MAX_CUT_POINTS``
    bounds their number.
    """
    count_columns, (splits,) = counts_df.drop(order).columns, find_splits(
        counts_df, [order]
    )
    sliced_df = with_slice_id(counts_df, order, splits)
    offsets = np.zeros((len(splits) + 1, len(count_columns)), np.int64)
    for slice_id, *totals in sliced_df.groupBy("_slice").sum(*count_columns).collect():
        offsets[slice_id + 1] = totals
    offsets = dict(zip(count_columns, offsets.cumsum(axis=0).T.tolist()))

    def cumulative_count(name: str) -> Column:
        offset = from_json(lit(str(offsets[name])), "array<bigint>")[col("_slice")]
        sum_in_slice = F.sum(name).over(Window.partitionBy("_slice").orderBy(order))
        return (offset + sum_in_slice).alias(f"cumulative_{name}")

    totals = {name: offsets[name][-1] for name in count_columns}
    return (
        sliced_df.select(*counts_df.columns, *map(cumulative_count, count_columns)),
        totals,
    )


def with_mean_ranks(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_rank`` for each non-null column. Tied values get their average rank.

    A single-value slice needs no sorting, so its rows are salted across all tasks. The broadcast
    totals have one row per slice, and ``slices.MAX_CUT_POINTS`` bounds their number.
    """
    ranked_df = rows
    for column, splits in zip(columns, find_splits(rows, columns)):
        totals_df = _slice_totals(
            with_slice_id(rows, column, splits), column, lit(1), by=()
        )
        salt = when(col("_is_tied"), xxhash64(*rows.columns))
        slice_window = Window.partitionBy("_slice", "_salt").orderBy(column)
        min_plus_max_rank = when(col("_is_tied"), 1 + col("_total")).otherwise(
            F.rank().over(slice_window) + count("*").over(slice_window)
        )
        rank = (col("_offset") + min_plus_max_rank / 2).alias(f"{column}_rank")
        ranked_df = (
            with_slice_id(ranked_df, column, splits)
            .join(broadcast(totals_df), "_slice")
            .withColumn("_salt", salt)
            .select(*ranked_df.columns, rank)
        )
    return ranked_df
