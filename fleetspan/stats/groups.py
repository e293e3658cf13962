"""Add per-group aggregates to each row, using salting to handle skewed groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleetspan.runtime import target_task_count

_SALTS_PER_TASK = 4

AggregateSpec = tuple[Callable[[Column], Column], Column | int]

ROW_COUNT: AggregateSpec = (F.sum, 1)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    split_by: str,
    salts_per_task: int = _SALTS_PER_TASK,
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add ``agg_fn(value).over(Window.partitionBy(keys))`` for each ``(agg_fn, value)``.

    A plain window would put each group in one task, and so would a join with the grouped rows:
    Spark cannot split a skewed join that directly follows an aggregate on its key. Instead, groups
    are salted with a hash of the ``split_by`` column and only the partial aggregates are combined.
    Each function must therefore be able to merge its own results, like ``sum``, ``min`` or ``max``.
    """
    salt = pmod(xxhash64(split_by), salts_per_task * target_task_count(df.sparkSession))
    salted_df = df.withColumn("_salt", salt)
    key_aliases = {key: f"_part_{key}" for key in (*keys, "_salt")}
    group_window = Window.partitionBy(*keys)
    aggregates_df = (
        salted_df.groupBy(*key_aliases)
        .agg(
            *(
                agg_fn(lit(value)).alias(name)
                for name, (agg_fn, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        .withColumnsRenamed(key_aliases)
    )
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return salted_df.join(aggregates_df, join_condition).select(
        *df.columns, *aggregates
    )
