"""Plans that write results to files or upsert them into a table, then read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.jobs.curating import repair_trace, write_history
from fleetspan.jobs.loading import (
    TRACE_SHARDS,
    read_shard_inventory,
    write_trace_shards,
)
from fleetspan.jobs.merging import IncrementalProfiles, ProfileStore, TraceStore
from fleetspan.operators.history import build_version_history, compute_daily_convergence
from fleetspan.plans import machines
from fleetspan.plans.sql_parts import (
    TRACE_PROFILES_CTE,
    STORED_ACTIVITY_CTE,
    VALID_ROWS_CTE,
)
from fleetspan.runtime import new_scratch_path
from fleetspan.sources.profile_csv import (
    export_profile_csv,
    read_profile_csv,
    write_profile_csv,
)
from fleetspan.sources.tables import PROFILE_COLUMNS, read_table
from fleetspan.sources.totals_tsv import read_totals, write_totals


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the availability profiles as headerless CSV files and read them back."""
    output_path = new_scratch_path(spark, "profiles")
    write_profile_csv(machines.availability_profile(spark, data_dir), output_path)
    return read_profile_csv(spark, output_path).select(PROFILE_COLUMNS)


PROFILE_FILES_SQL = machines.AVAILABILITY_PROFILE_SQL


def profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the availability profiles to a single CSV file with a header and read it back."""
    output_path = f"{new_scratch_path(spark, 'export')}/profiles.csv"
    export_profile_csv(machines.availability_profile(spark, data_dir), output_path)
    return read_profile_csv(spark, output_path).select(PROFILE_COLUMNS)


PROFILE_EXPORT_SQL = machines.AVAILABILITY_PROFILE_SQL


def totals_files(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Write the active time totals as TSV files and read them back."""
    output_path = new_scratch_path(spark, "totals")
    write_totals(machines.total_active_time(spark, data_dir), output_path, shards)
    return read_totals(spark, output_path)


TOTALS_FILES_SQL = machines.TOTAL_ACTIVE_TIME_SQL


def totals_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the active time totals as ten sorted shards and read them back."""
    return totals_files(spark, data_dir, TRACE_SHARDS)


TOTALS_SHARDS_SQL = machines.TOTAL_ACTIVE_TIME_SQL


def shard_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trace by machine into ten balanced shards and return the shard assignments."""
    output_path = new_scratch_path(spark, "trace-shards")
    write_trace_shards(read_table(spark, data_dir, "state_intervals"), output_path)
    return read_shard_inventory(spark, output_path)


def upsert_interval_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected intervals into the stored trace and return the result."""
    intervals_df = read_table(spark, data_dir, "state_intervals")
    store = TraceStore.create(intervals_df, new_scratch_path(spark, "trace"))
    store.merge(read_table(spark, data_dir, "interval_feed"))
    return store.read()


NEWEST_MESSAGES = """
SELECT seq, node_id, event_type, start_time, end_time, message_id FROM interval_feed
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY logged_at DESC, message_id DESC) = 1"""

UPSERT_INTERVAL_FEED_SQL = f"""({NEWEST_MESSAGES})
UNION ALL SELECT *, NULL FROM state_intervals ANTI JOIN interval_feed USING (seq)"""


def incremental_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored trace in monthly batches and return the refreshed profiles."""
    intervals_df = read_table(spark, data_dir, "state_intervals")
    profiles = IncrementalProfiles(
        intervals_df, new_scratch_path(spark, "incremental-profiles")
    )
    profiles.refresh(read_table(spark, data_dir, "interval_feed"))
    return profiles.read()


INCREMENTAL_PROFILE_REFRESH_SQL = f"""
WITH trace AS ({UPSERT_INTERVAL_FEED_SQL}), {TRACE_PROFILES_CTE}
SELECT * EXCLUDE (qualified) FROM profiles"""


def upsert_saved_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current trace's profiles into the saved profiles and return the result."""
    saved_profiles_df = read_table(spark, data_dir, "saved_profiles")
    store = ProfileStore.create(
        saved_profiles_df, new_scratch_path(spark, "profile-store")
    )
    store.merge(machines.availability_profile(spark, data_dir))
    return store.read()


UPSERT_SAVED_PROFILES_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT * EXCLUDE (qualified),
       if(node_id IN (SELECT node_id FROM saved_profiles), 'updated', 'inserted') AS outcome
FROM profiles
UNION ALL SELECT *, 'kept' FROM saved_profiles ANTI JOIN profiles USING (node_id)"""


def trace_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the trace into non-overlapping state periods per machine, marking gaps as unknown."""
    intervals_df = read_table(spark, data_dir, "state_intervals")
    return repair_trace(intervals_df, new_scratch_path(spark, "repaired"))


TRACE_REPAIR_JOB_SQL = f"""WITH trace AS (SELECT * FROM state_intervals), {VALID_ROWS_CTE},
claims AS (SELECT * FROM usable WHERE event_type IN ('0', '1') AND e > s),
stretches AS (
    SELECT node_id, t, lead(t) OVER (PARTITION BY node_id ORDER BY t) AS u
    FROM (SELECT node_id, s AS t FROM claims UNION SELECT node_id, e FROM claims)
    QUALIFY u IS NOT NULL
),
settled AS (
    SELECT x.node_id, t, u, if(count(DISTINCT event_type) = 2, u - t, 0) AS disputed,
           CASE first(event_type ORDER BY s DESC, seq DESC, event_type DESC)
               WHEN '1' THEN 'up' WHEN '0' THEN 'down' ELSE 'unknown' END AS state
    FROM stretches x LEFT JOIN claims c ON c.node_id = x.node_id AND s <= t AND e >= u
    GROUP BY x.node_id, t, u
),
numbered AS (
    SELECT *, count(*) FILTER (state IS DISTINCT FROM previous)
        OVER (PARTITION BY node_id ORDER BY t) AS period_no
    FROM (SELECT *, lag(state) OVER (PARTITION BY node_id ORDER BY t) AS previous FROM settled)
)
SELECT node_id, period_no, state, min(t) AS start_epoch, max(u) AS end_epoch,
       sum(disputed)::BIGINT AS disputed_seconds
FROM numbered GROUP BY ALL"""


def trace_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each trace row with its validity period (SCD Type 2)."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("state_intervals", "interval_feed")
    )
    return write_history(*input_dfs, new_scratch_path(spark, "history"))


TRACE_HISTORY_JOB_SQL = """
SELECT seq, row_number() OVER w AS version_no, message_id, logged_at AS valid_from,
       lead(logged_at) OVER w AS valid_to, node_id, event_type, start_time, end_time
FROM (SELECT DISTINCT * FROM interval_feed)
WINDOW w AS (PARTITION BY seq ORDER BY logged_at, message_id)
UNION ALL
SELECT seq, 0, NULL, NULL, replaced_at, node_id, event_type, start_time, end_time
FROM state_intervals
LEFT JOIN (SELECT seq, min(logged_at) AS replaced_at FROM interval_feed GROUP BY seq) USING (seq)"""


def late_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active time as of each wait period, plus later corrections and late arrivals."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("state_intervals", "interval_feed")
    )
    return compute_daily_convergence(build_version_history(*input_dfs))


LATE_DATA_REPORT_SQL = f"""WITH trace AS ({TRACE_HISTORY_JOB_SQL}), {VALID_ROWS_CTE},
days AS (
    SELECT *, least(e, 86400 * (day + 1)) - greatest(s, 86400 * day) AS seconds,
           epoch_us(valid_from) AS begun, epoch_us(valid_to) AS ended,
           1000000 * (86400 * (day + 1) + 3600 * wait_hours) AS moment
    FROM (SELECT *, unnest(range(floor(s / 86400)::BIGINT, ceil(e / 86400)::BIGINT)) AS day
          FROM active WHERE e > s),
         unnest([0, 1, 6, 24, 168, 720]) AS waits(wait_hours)
)
SELECT DATE '1970-01-01' + day::INT AS activity_date, wait_hours,
       sum(if(begun > moment OR ended <= moment, 0, seconds))::BIGINT AS known_seconds,
       sum(if(begun > moment, 0, if(ended > moment, seconds, 0)))::BIGINT AS replaced_seconds,
       sum(if(ended IS NULL AND begun > moment, seconds, 0))::BIGINT AS late_seconds,
       sum(if(ended IS NULL, seconds, 0))::BIGINT AS final_seconds
FROM days GROUP BY ALL"""
