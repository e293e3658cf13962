"""Jobs that validate text files before a run. Each writes Parquet to a new directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetspan.operators.profile_checks import audit_profile_lines
from fleetspan.operators.trace_lines import (
    count_lines_by_class,
    find_malformed_active_lines,
)
from fleetspan.sources import files
from fleetspan.sources.text import read_lines, read_numbered_lines


def check_trace(spark: SparkSession, trace_path: str, output: str) -> None:
    """Write line counts per file to ``output/census`` and malformed lines to ``output/faults``."""
    with files.new_output(spark, output) as output_dir:
        count_lines_by_class(read_lines(spark, trace_path)).write.parquet(
            f"{output_dir}/census"
        )
        find_malformed_active_lines(
            read_numbered_lines(spark, trace_path)
        ).write.parquet(f"{output_dir}/faults")


def check_profiles(spark: SparkSession, profile_csv: str, output: str) -> None:
    """Validate profile CSV files and write one row per issue found on each line."""
    with files.new_output(spark, output) as output_dir:
        audit_profile_lines(read_numbered_lines(spark, profile_csv)).write.parquet(
            output_dir
        )
