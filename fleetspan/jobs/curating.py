"""Jobs that write a cleaned or versioned copy of the trace. A rerun overwrites their output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspan.operators.history import build_version_history, get_trace_as_of
from fleetspan.operators.repair import (
    to_trace_lines,
    repair_timeline,
    get_rejected_rows,
)
from fleetspan.sources import files


def repair_trace(intervals: DataFrame, output: str) -> DataFrame:
    """Write the repaired ``timeline``, its text form to ``trace`` and rejected rows to ``set_aside``.

    Returns the written timeline.
    """
    spark = intervals.sparkSession
    text_path = f"{output}/trace"
    files.replace_table(get_rejected_rows(intervals), f"{output}/set_aside")
    files.replace_table(repair_timeline(intervals), f"{output}/timeline")
    timeline = spark.read.parquet(f"{output}/timeline")
    to_trace_lines(timeline).write.mode(files.resolve_save_mode(spark, text_path)).text(
        text_path
    )
    return timeline


def write_history(stored_trace: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Write and return the version history of all rows in the stored trace and the feed."""
    files.replace_table(build_version_history(stored_trace, feed), output)
    return stored_trace.sparkSession.read.parquet(output)


def read_trace_as_of(
    spark: SparkSession, history_path: str, as_of: datetime
) -> DataFrame:
    """Read a point-in-time snapshot of the trace from the output of ``write_history``."""
    return get_trace_as_of(spark.read.parquet(history_path), as_of)
