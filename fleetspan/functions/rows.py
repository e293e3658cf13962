"""Helpers for building and validating rows with column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, raise_error, struct, when


def explode_records(
    records: Iterable[Mapping[str, Column | float | str | None]],
) -> Column:
    """Return a ``select`` expression that emits one row per record, using its keys as column names."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def projection_barrier(**columns: Column) -> Column:
    """Wrap expensive columns for ``select`` so that downstream filters do not recompute them.

    Catalyst inlines a plain projection into every filter that references it, which would tokenize
    each line several times. Filters on a generator's output are not pushed down through it.
    """
    return explode_records([columns])


def assert_no_invalid_rows(
    df: DataFrame,
    is_invalid: Column,
    error_message: Column,
    guarded_columns: Sequence[str],
) -> DataFrame:
    """Return the rows of ``df``, failing the job with ``error_message`` if any row is invalid.

    The check is a filter, so it runs even if no column is read. ``guarded_columns`` then pass
    through a generator; otherwise a downstream filter on them could be pushed down and drop the
    invalid row before it is checked.
    """
    validated_df = df.filter(
        when(is_invalid, raise_error(error_message)).otherwise(True)
    )
    other_columns = [name for name in df.columns if name not in guarded_columns]
    return validated_df.select(
        *other_columns,
        projection_barrier(**{name: col(name) for name in guarded_columns}),
    )
