"""Totals, profiles and qualification of the machines in the stored trace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.operators import (
    activity,
    intervals,
    profile_checks,
    qualification,
    ranking,
)
from fleetspan.operators.continuity import audit_continuity
from fleetspan.plans.sql_parts import STORED_ACTIVITY_CTE
from fleetspan.sources.tables import read_table


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_intervals")


def active_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace rows whose event type exactly matches the active state."""
    return intervals.filter_active(_trace(spark, data_dir))


ACTIVE_INTERVALS_SQL = "SELECT * FROM state_intervals WHERE event_type = '1'"


def interval_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whole-second bounds and signed and clamped durations of valid active intervals."""
    return intervals.get_active_durations(_trace(spark, data_dir)).select(
        "seq", "node_id", "start_s", "end_s", "signed_seconds", "active_seconds"
    )


INTERVAL_DURATIONS_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT seq, node_id, s AS start_s, e AS end_s, e - s AS signed_seconds,
       greatest(e - s, 0) AS active_seconds
FROM active"""


def machine_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active time and bounds per machine, showing where totals and profiles differ."""
    return activity.compute_machine_activity(_trace(spark, data_dir))


MACHINE_ACTIVITY_SQL = f"WITH {STORED_ACTIVITY_CTE} SELECT * FROM activity"


def total_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active seconds per machine, counting reversed intervals as negative durations."""
    return activity.compute_total_active_time(_trace(spark, data_dir))


TOTAL_ACTIVE_TIME_SQL = (
    f"WITH {STORED_ACTIVITY_CTE} SELECT node_id, total_seconds FROM activity"
)


def clamped_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum active seconds per machine, clamping the duration of reversed intervals to zero."""
    return machine_activity(spark, data_dir).select("node_id", "active_seconds")


CLAMPED_ACTIVE_TIME_SQL = (
    f"WITH {STORED_ACTIVITY_CTE} SELECT node_id, active_seconds FROM activity"
)


def observation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's earliest start, latest end and the span between them."""
    output_columns = ["node_id", "start_epoch", "end_epoch", "span_seconds"]
    return machine_activity(spark, data_dir).select(output_columns)


OBSERVATION_BOUNDS_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT node_id, start_epoch, end_epoch, span_seconds FROM activity"""


def positive_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity for machines with a positive observation span, which a profile requires."""
    return activity.filter_positive_span(machine_activity(spark, data_dir))


POSITIVE_SPAN_SQL = (
    f"WITH {STORED_ACTIVITY_CTE} SELECT * FROM activity WHERE span_seconds > 0"
)


def availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's average active hours per day, observation span and bounds."""
    return activity.build_availability_profiles(_trace(spark, data_dir))


AVAILABILITY_PROFILE_SQL = (
    f"WITH {STORED_ACTIVITY_CTE} SELECT * EXCLUDE (qualified) FROM profiles"
)


def ordered_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profiles in ascending order of machine ID."""
    return ranking.order_by_machine(availability_profile(spark, data_dir))


ORDERED_PROFILES_SQL = f"{AVAILABILITY_PROFILE_SQL} ORDER BY node_id"


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five profiles of an export, ordered by machine ID."""
    return ranking.get_first_machines(availability_profile(spark, data_dir))


PROFILE_PREVIEW_SQL = f"{ORDERED_PROFILES_SQL} LIMIT 5"


def qualified_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines with an active span of at least 300 days averaging at least an hour a day."""
    return qualification.qualified_machines(_trace(spark, data_dir))


QUALIFIED_MACHINES_SQL = f"{AVAILABILITY_PROFILE_SQL} WHERE qualified"


def top_avg_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five qualified machines by hours per day, with the total qualified count."""
    return qualification.get_top_qualified(_trace(spark, data_dir))


TOP_AVG_HOURS_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT (row_number() OVER (ORDER BY avg_hours_per_day DESC, node_id))::INT AS place, node_id,
       avg_hours_per_day, active_span_days, count(*) OVER () AS qualified_machines
FROM profiles WHERE qualified QUALIFY place <= 5"""


def qualification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines by outcome: qualified, or the first qualification check they fail."""
    return qualification.compute_qualification_funnel(_trace(spark, data_dir))


QUALIFICATION_FUNNEL_SQL = f"""WITH {STORED_ACTIVITY_CTE},
machines AS (
    SELECT node_id, CASE
        WHEN span_seconds IS NULL THEN 'no_active_rows' WHEN span_seconds <= 0 THEN 'no_span'
        WHEN span_seconds < 25920000 THEN 'short_span'
        WHEN 24 * active_seconds < span_seconds THEN 'low_average' ELSE 'qualified'
    END AS outcome
    FROM (SELECT DISTINCT node_id FROM trace WHERE node_id IS NOT NULL)
    LEFT JOIN activity USING (node_id)
)
SELECT outcome, count(node_id) AS machines,
       count(node_id) / nullif(sum(count(node_id)) OVER (), 0) AS share
FROM unnest(['no_active_rows', 'no_span', 'short_span', 'low_average', 'qualified']) o(outcome)
LEFT JOIN machines USING (outcome) GROUP BY outcome"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualifying machines and sum their active time per span and daily-hours threshold."""
    return qualification.sweep_thresholds(_trace(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""WITH {STORED_ACTIVITY_CTE},
rules AS (
    SELECT min_days, unnest([1, 2, 4, 8, 12, 20, 23]) AS min_hours
    FROM unnest([30, 100, 200, 300, 365, 500]) d(min_days)
)
SELECT min_days, min_hours, count(node_id) AS machines,
       coalesce(sum(active_seconds), 0)::BIGINT AS active_seconds
FROM rules LEFT JOIN activity
    ON span_seconds >= 86400 * min_days AND 24 * active_seconds >= min_hours * span_seconds
GROUP BY min_days, min_hours"""


def qualified_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's summary statistics for qualified and unqualified machines."""
    return qualification.summarize_by_qualification(_trace(spark, data_dir))


QUALIFIED_FLEET_SUMMARY_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT qualified, count(*) AS machines, avg(y) AS mean_utilization, median(y) AS median_utilization,
       median(x) AS median_span_days, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
FROM (SELECT qualified, active_span_days AS x, avg_hours_per_day / 24 * 100 AS y FROM profiles)
GROUP BY qualified"""


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and saved daily hours per machine, including added and removed machines."""
    saved_profiles_df = read_table(spark, data_dir, "saved_profiles")
    return profile_checks.compute_profile_drift(
        saved_profiles_df, availability_profile(spark, data_dir)
    )


PROFILE_DRIFT_SQL = f"""WITH {STORED_ACTIVITY_CTE}
SELECT node_id,
       CASE WHEN saved.node_id IS NULL THEN 'new' WHEN profiles.node_id IS NULL THEN 'gone'
            ELSE 'both' END AS status,
       if(isfinite(saved.avg_hours_per_day), saved.avg_hours_per_day, NULL) AS old_hours,
       profiles.avg_hours_per_day AS new_hours, new_hours - old_hours AS hours_change
FROM saved_profiles AS saved FULL JOIN profiles USING (node_id)"""


def trace_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, reversed and zero-length intervals, gaps and overlaps per machine."""
    return audit_continuity(_trace(spark, data_dir))


TRACE_CONTINUITY_AUDIT_SQL = f"""WITH {STORED_ACTIVITY_CTE},
spans AS (SELECT node_id, start_time, end_time, count(*) AS copies FROM usable GROUP BY ALL),
compared AS (
    SELECT *, if(end_time > start_time, start_time - max(end_time) OVER (
        PARTITION BY node_id, end_time > start_time ORDER BY start_time, end_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), NULL) AS distance FROM spans
)
SELECT node_id, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeat_count,
       count(*) FILTER (end_time < start_time) AS reversed_count,
       count(*) FILTER (end_time = start_time) AS empty_count,
       count(*) FILTER (distance > 0) AS gap_count, count(*) FILTER (distance < 0) AS overlap_count,
       coalesce(sum(distance) FILTER (distance > 0), 0) AS gap_seconds
FROM compared GROUP BY node_id"""
