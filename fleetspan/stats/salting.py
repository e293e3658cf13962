"""Salted lookup joins for skewed join keys.

Only the skewed keys are salted, so the rest of the lookup table is not replicated, and the input is
read once. The choice of skewed keys affects the query plan but never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

_ROWS_PER_SALT = 500
_MAX_SALTS = 4096
_MAX_CROWDED_KEYS = 10_000


def find_skewed_keys(df: DataFrame, key: str, weight: Column | int = 1) -> DataFrame:
    """Return the most frequent values of ``key`` and the number of ``salts`` for each.

    Each row counts ``weight`` times. At most ``_MAX_CROWDED_KEYS`` values are returned, so they can
    be broadcast. Any other value has few rows, or at most ``1 / _MAX_CROWDED_KEYS`` of the total.
    """
    num_salts = least(ceil(col("_size") / _ROWS_PER_SALT), lit(_MAX_SALTS))
    return (
        df.groupBy(key)
        .agg(F.sum(lit(weight)).alias("_size"))
        .filter(num_salts > 1)
        .orderBy(desc("_size"), key)
        .limit(_MAX_CROWDED_KEYS)
        .select(key, num_salts.alias("salts"))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    skewed_keys_df: DataFrame,
    salt_hash: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on the key of ``skewed_keys_df``, which must be unique in ``lookup_df``.

    ``skewed_keys_df`` is the output of ``find_skewed_keys``. Rows with those keys are salted by
    ``salt_hash``, which must be deterministic across task retries.
    """
    key = skewed_keys_df.columns[0]
    num_salts = coalesce("_salts", lit(1))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            broadcast(skewed_keys_df.toDF(key, "_salts")), key, "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_salts")

    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return (
        with_salt(df, pmod(salt_hash, num_salts))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )
