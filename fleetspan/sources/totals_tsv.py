"""Read and write totals files: headerless TSV with a machine id and its total seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.sources.shards import shard_by_machine

TOTALS_SCHEMA = "node_id bigint, total_seconds bigint"


def write_totals(
    totals_df: DataFrame,
    output_dir: str,
    num_shards: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write at most ``num_shards`` TSV files, each sorted by ``node_id``."""
    sharded_df = shard_by_machine(
        totals_df.select("node_id", "total_seconds"), num_shards
    )
    sharded_df.write.option("maxRecordsPerFile", 0).csv(output_dir, mode=mode, sep="\t")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read totals files, failing on any malformed line."""
    return spark.read.csv(path, schema=TOTALS_SCHEMA, sep="\t", mode="FAILFAST")
