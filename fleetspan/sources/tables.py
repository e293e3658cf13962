"""Schemas and a reader for a data directory's Parquet tables, stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INTERVAL_SCHEMA = (
    "seq bigint, node_id bigint, event_type string, start_time double, end_time double"
)
FEED_SCHEMA = f"message_id bigint, logged_at timestamp, {INTERVAL_SCHEMA}"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

PROFILE_TYPES = {
    "node_id": "bigint",
    "avg_hours_per_day": "double",
    "active_span_days": "double",
    "start_epoch": "bigint",
    "end_epoch": "bigint",
}
PROFILE_COLUMNS = list(PROFILE_TYPES)
PROFILE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PROFILE_TYPES.items())

SCHEMAS = {
    "state_intervals": INTERVAL_SCHEMA,
    "interval_feed": FEED_SCHEMA,
    "trace_lines": LINE_SCHEMA,
    "vetted_lines": LINE_SCHEMA,
    "saved_profiles": PROFILE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
