"""Parsing and data quality checks for raw trace lines and exported profile lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.jobs.loading import load_trace
from fleetspan.operators import trace_lines
from fleetspan.operators.profile_checks import audit_profile_lines
from fleetspan.plans.sql_parts import PROFILE_CELLS_CTE, RAW_TRACE_CTE, VETTED_TRACE_CTE
from fleetspan.runtime import new_scratch_path
from fleetspan.sources.tables import read_table


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace lines that are neither blank nor comments."""
    return trace_lines.drop_comments(read_table(spark, data_dir, "trace_lines"))


DATA_LINES_SQL = f"""WITH {RAW_TRACE_CTE}
SELECT line_id, file_name, line FROM tokens WHERE NOT is_comment AND NOT is_blank"""


def trace_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four fields as strings from each trace line that has all of them."""
    return trace_lines.split_fields(read_table(spark, data_dir, "trace_lines")).drop(
        "line"
    )


TRACE_FIELDS_SQL = f"""WITH {RAW_TRACE_CTE}
SELECT line_id, file_name, t[2] AS node_token, event_type, t[4] AS start_token, t[5] AS end_token
FROM parsed WHERE has_fields"""


def lenient_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw trace into typed active intervals, dropping malformed ones."""
    return trace_lines.parse_lenient(read_table(spark, data_dir, "trace_lines"))


LENIENT_INTERVALS_SQL = (
    f"WITH {RAW_TRACE_CTE} SELECT * FROM trace WHERE event_type = '1'"
)


def strict_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the validated trace into typed active intervals, failing on malformed ones."""
    return trace_lines.parse_strict(read_table(spark, data_dir, "vetted_lines"))


STRICT_INTERVALS_SQL = (
    f"WITH {VETTED_TRACE_CTE} SELECT * FROM trace WHERE event_type = '1'"
)


def trace_line_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace file's size and its counts of usable and skipped lines, by reason."""
    return trace_lines.count_lines_by_class(read_table(spark, data_dir, "trace_lines"))


TRACE_LINE_CENSUS_SQL = f"""WITH {RAW_TRACE_CTE},
classed AS (
    SELECT file_name, line, CASE
        WHEN is_comment THEN 'comment' WHEN is_blank THEN 'blank' WHEN len(t) < 5 THEN 'short'
        WHEN event_type <> '1' THEN 'inactive' WHEN node_id IS NULL THEN 'id'
        WHEN start_time IS NULL OR end_time IS NULL THEN 'time' ELSE 'active'
    END AS class FROM parsed
)
SELECT file_name, count(*) AS all_lines, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       count(*) FILTER (class = 'comment') AS comment_lines,
       count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'short') AS short_lines,
       count(*) FILTER (class = 'inactive') AS inactive_lines,
       count(*) FILTER (class = 'id') AS bad_id_lines,
       count(*) FILTER (class = 'time') AS bad_time_lines,
       count(*) FILTER (class = 'active') AS active_lines
FROM classed GROUP BY file_name"""


def malformed_active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the malformed active lines that fail the totals job and that the profile job drops."""
    return trace_lines.find_malformed_active_lines(
        read_table(spark, data_dir, "trace_lines")
    )


MALFORMED_ACTIVE_LINES_SQL = f"""WITH {RAW_TRACE_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
           CASE WHEN node_id IS NULL THEN 2 WHEN start_time IS NULL THEN 4
                WHEN end_time IS NULL THEN 5 END AS fault
    FROM parsed
)
SELECT line_id, file_name, line_no,
       CASE fault WHEN 2 THEN 'bad_id' WHEN 4 THEN 'bad_start' ELSE 'bad_end' END AS reason,
       t[fault] AS token
FROM placed WHERE has_fields AND event_type = '1' AND fault IS NOT NULL"""


def load_trace_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trace into a typed table, quarantining unparseable lines."""
    output_path = new_scratch_path(spark, "loaded-trace")
    load_trace(read_table(spark, data_dir, "trace_lines"), output_path)
    return spark.read.parquet(f"{output_path}/intervals").drop("file_name")


LOAD_TRACE_INTERVALS_SQL = (
    f"WITH {RAW_TRACE_CTE} SELECT * EXCLUDE (file_name) FROM trace"
)


def profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exported profile lines with missing, duplicate, invalid or inconsistent values."""
    return audit_profile_lines(read_table(spark, data_dir, "profile_lines"))


PROFILE_AUDIT_SQL = f"""WITH {PROFILE_CELLS_CTE},
readable AS (
    SELECT *, min(line_id) OVER (PARTITION BY node_id) AS first_line,
           end_epoch::HUGEINT - start_epoch AS span
    FROM exported WHERE NOT unreadable
),
findings AS (
    SELECT line_id, unnest([
        if(node_id + avg_hours_per_day + active_span_days + span IS NULL, 'missing_value', NULL),
        if(node_id IS NOT NULL AND line_id > first_line, 'repeated_id', NULL),
        if(avg_hours_per_day < 0 OR avg_hours_per_day > 24, 'impossible_hours', NULL),
        if(span <= 0, 'bad_bounds', NULL),
        if(span > 0 AND abs(active_span_days - span / 86400) > 1e-2, 'span_mismatch', NULL)
    ]) AS problem, file_name, node_id FROM readable
    UNION ALL SELECT line_id, 'unreadable', file_name, NULL FROM exported WHERE unreadable
)
SELECT * FROM findings WHERE problem IS NOT NULL"""
