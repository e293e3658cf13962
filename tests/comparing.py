"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetspan.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot reorder rows."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        _sort_for_comparison(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=name
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype == float:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def assert_agrees_with_sql(
    spark: SparkSession,
    analysis: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Sequence[str],
) -> None:
    """Compare an analysis with its reference SQL on each data directory, in parallel."""

    def check(data_dir: str) -> None:
        result_df = analysis(spark, data_dir)
        assert_same_rows(result_df, run_sql(sql, data_dir))
        assert_scalable_plan(result_df)

    with ThreadPoolExecutor() as pool:
        list(pool.map(check, data_dirs))
