"""Jobs that store the trace, or tables derived from it, as Parquet for downstream analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract

from fleetspan.operators.daily import format_daily_activity, machine_days
from fleetspan.operators.intervals import is_active
from fleetspan.operators.sessions import build_session_pieces
from fleetspan.operators.trace_lines import parse_all_states, get_unparseable_lines
from fleetspan.sources import files
from fleetspan.sources.shards import shard_by_machine_balanced

TRACE_SHARDS = 10


def load_trace(lines: DataFrame, output: str) -> None:
    """Parse trace lines into the table ``output/intervals``, overwriting any previous run.

    Intervals of every state are kept, with untruncated times. Unparseable data lines are
    quarantined unchanged in ``output/set_aside``, with their source file and rejection reason.
    """
    files.replace_table(get_unparseable_lines(lines), f"{output}/set_aside")
    files.replace_table(parse_all_states(lines), f"{output}/intervals")


def write_trace_shards(
    intervals: DataFrame,
    output: str,
    num_shards: int = TRACE_SHARDS,
    replace: bool = False,
) -> None:
    """Write all rows unchanged to at most ``num_shards`` files, partitioned and sorted by machine id."""
    mode = (
        files.resolve_save_mode(intervals.sparkSession, output)
        if replace
        else "errorifexists"
    )
    writer = shard_by_machine_balanced(intervals, num_shards).write.option(
        "maxRecordsPerFile", 0
    )
    writer.parquet(output, mode=mode)


def read_shard_inventory(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return each machine's shard number, file count, and total and active row counts."""
    return (
        spark.read.parquet(shard_dir)
        .groupBy("node_id", col("_metadata.file_name").alias("file"))
        .agg(count("*").alias("rows"), count_if(is_active()).alias("active"))
        .groupBy("node_id")
        .agg(
            F.min(regexp_extract("file", r"^part-(\d+)", 1).cast("int")).alias("shard"),
            count("*").alias("file_count"),
            F.sum("rows").alias("row_count"),
            F.sum("active").alias("active_rows"),
        )
    )


def write_daily_activity(intervals: DataFrame, output: str) -> None:
    """Create or overwrite the table of actual active time per machine and date."""
    files.replace_table(
        format_daily_activity(machine_days(build_session_pieces(intervals))), output
    )
