"""Streaming file sources. The views also accept any other stream with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.sources.text import TEXT_OPTIONS, line_columns


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files last modified more than a week before the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from trace text files."""
    text_df = (
        _create_stream_reader(spark, files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(folder)
    )
    return text_df.select(line_columns())


def stream_intervals(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream intervals from Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INTERVAL_SCHEMA)
        .parquet(folder)
    )


def stream_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet files."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(folder)
    )
