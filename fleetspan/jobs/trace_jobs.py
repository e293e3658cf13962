"""Jobs that aggregate raw trace text into per-machine result files. Each scans the text once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetspan.operators.activity import (
    build_availability_profiles,
    compute_total_active_time,
)
from fleetspan.operators.qualification import (
    DEFAULT_RULE,
    QualificationRule,
    qualified_machines,
)
from fleetspan.operators.ranking import DEFAULT_TOP_N
from fleetspan.operators.trace_lines import parse_lenient, parse_strict
from fleetspan.runtime import cached
from fleetspan.sources import files
from fleetspan.sources.profile_csv import (
    export_profile_csv,
    read_profile_csv,
    write_profile_csv,
)
from fleetspan.sources.text import read_lines
from fleetspan.sources.totals_tsv import write_totals

EXPORT_SHARDS = 10


def _read_valid_intervals(spark: SparkSession, trace: str) -> DataFrame:
    return parse_lenient(read_lines(spark, trace))


def run_profile(
    spark: SparkSession, trace: str, output: str, shards: int | None = None
) -> None:
    """Write each machine's profile as headerless CSV to a new directory, skipping malformed lines."""
    with files.new_output(spark, output) as output_dir:
        write_profile_csv(
            build_availability_profiles(_read_valid_intervals(spark, trace)),
            output_dir,
            shards,
        )


def run_totals(spark: SparkSession, trace: str, output: str, shards: int = 1) -> None:
    """Write each machine's signed total active time to at most ``shards`` TSV files in a new directory.

    If any active line has a malformed number, the job fails and leaves no output.
    """
    with files.new_output(spark, output) as output_dir:
        write_totals(
            compute_total_active_time(parse_strict(read_lines(spark, trace))),
            output_dir,
            shards,
        )


def run_qualified(
    spark: SparkSession,
    trace: str,
    output: str,
    min_days: int = DEFAULT_RULE.min_days,
    min_seconds_per_day: int = DEFAULT_RULE.min_seconds_per_day,
) -> None:
    """Like ``run_profile``, but only for the machines that meet both thresholds."""
    rule = QualificationRule(min_days, min_seconds_per_day)
    with files.new_output(spark, output) as output_dir:
        write_profile_csv(
            qualified_machines(_read_valid_intervals(spark, trace), rule), output_dir
        )


@dataclass(frozen=True)
class ExportResult:
    """The paths of an export's shard directory and single CSV file, and a preview of that file."""

    shards: str
    file: str
    preview: list[str]


def run_export(
    spark: SparkSession, trace: str, output: str, shards: int = EXPORT_SHARDS
) -> ExportResult:
    """Profile the trace into ``output/shards``, and export it as ``output/profiles.csv``.

    Both are replaced if an earlier run, finished or not, left them. Nothing else in ``output`` is
    touched.
    """
    shard_dir = f"{output}/shards"
    csv_path = f"{output}/profiles.csv"
    files.validate_outputs_exclude_input(spark, trace, shard_dir, csv_path)
    mode = files.resolve_save_mode(spark, shard_dir)
    with cached(
        build_availability_profiles(_read_valid_intervals(spark, trace))
    ) as profiles:
        write_profile_csv(profiles, shard_dir, shards, mode=mode)
        export_profile_csv(profiles, csv_path)
    return ExportResult(
        shard_dir, csv_path, files.read_first_lines(spark, csv_path, 1 + DEFAULT_TOP_N)
    )
