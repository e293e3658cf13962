"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetspan.runtime import MAX_BROADCAST_ROWS, target_task_count


def _with_salt(df: DataFrame, salt_by: str, salts: int) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(salt_by), lit(salts)).cast("int"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``df`` to spread hot keys across tasks.

    Each ``lookup_df`` row is replicated only to the salts present for its key. ``df`` is read twice.
    """
    salted_df = _with_salt(df, salt_by, target_task_count(df.sparkSession))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, materialized lookup table: broadcast it if small, else use ``salted_join``."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only groups that satisfy ``having``.

    Groups are partially aggregated before the shuffle and joined back using 64 salts. A bitmask
    tracks each group's salts, so small groups are not replicated 64 times. ``df`` is read twice.
    """
    salted_df = _with_salt(df, salt_by, 64)
    groups_df = salted_df.groupBy(key).agg(
        bit_or(expr("shiftleft(1L, _salt)")).alias("_salts"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    replicated_df = (
        (groups_df if having is None else groups_df.filter(having))
        .withColumn("_salt", explode(sequence(lit(0), lit(63))))
        .filter(getbit("_salts", "_salt") == 1)
    )
    return salted_df.join(replicated_df.drop("_salts"), [key, "_salt"]).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    ``df`` should be materialized and have only a few numeric columns. Broadcasting it avoids
    shuffling the texts on the other side of the join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_to_documents(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` to the ``doc_id`` of each row in ``docs_df``, using null-safe equality."""
    renamed_df = results_df.withColumnRenamed("doc_id", "_id")
    join_condition = col("doc_id").eqNullSafe(col("_id"))
    return docs_df.select("doc_id").join(renamed_df, join_condition, "left").drop("_id")
