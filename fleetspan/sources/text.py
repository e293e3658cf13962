"""Read text files as one row per line. A path is a file, directory tree or glob, and must exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from fleetspan.runtime import MAX_BROADCAST_ROWS, materialize

# Split on line feeds only. The carriage return in a CRLF file remains as trailing whitespace,
# which both line formats ignore.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def line_columns() -> list[Column]:
    """Return the ``file_name`` (base name) and ``line`` columns for a text scan or stream."""
    # Spark percent-encodes the name but not plus signs, so escape those before URL-decoding.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return [url_decode(encoded_name).alias("file_name"), col("value").alias("line")]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name`` and ``line`` columns."""
    return spark.read.options(**TEXT_OPTIONS).text(str(path)).select(line_columns())


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read like ``read_lines``, adding a 1-based ``line_id`` that spans the files in path order.

    Row ids are consecutive within a file block, so a line's number is its position in its block
    plus the line count of all preceding blocks. Block boundaries can differ between scans, so the
    lines are materialized from a single scan. The unpartitioned window has only one row per block.
    """
    block_keys = ["file_path", "file_block_start"]
    text_df = spark.read.options(**TEXT_OPTIONS).text(str(path))
    row_id = monotonically_increasing_id().alias("row_id")
    metadata_columns = (f"_metadata.{name}" for name in block_keys)
    lines_df = materialize(text_df.select(*metadata_columns, row_id, *line_columns()))
    last_line_id = F.sum("lines").over(Window.orderBy(block_keys))
    offsets_df = materialize(
        lines_df.groupBy(block_keys)
        .agg(count("*").alias("lines"), F.max("row_id").alias("last_row_id"))
        .select(*block_keys, (last_line_id - col("last_row_id")).alias("shift"))
    )
    if offsets_df.count() <= MAX_BROADCAST_ROWS:
        offsets_df = broadcast(offsets_df)
    line_id = (col("row_id") + col("shift")).alias("line_id")
    return lines_df.join(offsets_df, block_keys).select(line_id, "file_name", "line")
