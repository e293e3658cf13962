"""Helpers for building small test DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetspan.functions.epochs import DAY
from fleetspan.runtime import create_local_df
from fleetspan.sources.tables import INTERVAL_SCHEMA, LINE_SCHEMA, PROFILE_SCHEMA

# Twelve machines in three well-separated clusters, as (hours per day, span in days, start day).
THREE_CLUSTER_MACHINES = [
    (1.2, 300, 0),
    (2.4, 305, 10),
    (3.6, 310, 5),
    (1.8, 310, 15),
    (12.0, 400, 200),
    (13.2, 410, 210),
    (10.8, 420, 190),
    (12.6, 430, 205),
    (24.0, 500, 50),
    (24.0, 510, 60),
    (22.8, 520, 40),
    (21.6, 530, 55),
]


def make_trace_df(
    spark: SparkSession, ranges: Mapping[int, Iterable[Sequence[float]]]
) -> DataFrame:
    """Build a DataFrame of active intervals from each machine's (start, end) pairs."""
    rows = [
        (0, node, "1", float(s), float(e))
        for node, pairs in ranges.items()
        for s, e in pairs
    ]
    return create_local_df(spark, rows, INTERVAL_SCHEMA)


def make_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Build a DataFrame of one file's lines, using the zero-based index as ``line_id``."""
    return create_local_df(
        spark, [(i, "a.txt", line) for i, line in enumerate(lines)], LINE_SCHEMA
    )


def profile_rows(machines: Iterable[Sequence[float]]) -> list[tuple]:
    """Build profile rows from (hours per day, span in days, start day), with IDs from 1."""
    return [
        (node, float(hours), float(span), round(day * DAY), round((day + span) * DAY))
        for node, (hours, span, day) in enumerate(machines, start=1)
    ]


def make_profiles_df(
    spark: SparkSession, machines: Iterable[Sequence[float]]
) -> DataFrame:
    """Return the rows from ``profile_rows`` as a DataFrame."""
    return create_local_df(spark, profile_rows(machines), PROFILE_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = df.select(*columns or df.columns).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def list_part_files(output_dir: Path) -> list[Path]:
    """List the part files in a Spark output directory."""
    return sorted(output_dir.glob("part-*"))
