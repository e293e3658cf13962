"""Fleet-level analyses over time and analyses of relationships between machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.operators import capacity, clusters, co_failure, monthly, reliability
from fleetspan.operators.complementary import build_complementary_groups
from fleetspan.operators.sessions import merge_session_pieces, build_session_pieces
from fleetspan.plans.dates import LAST_TWO_WEEKS_START_EPOCH, TRACE_END_EPOCH
from fleetspan.plans.sql_parts import SESSION_DAYS_CTE, SESSION_HOURS_CTE, SESSIONS_CTE
from fleetspan.sources.tables import read_table

_SESSION_MONTHS = f"""{SESSION_DAYS_CTE},
months AS (
    SELECT node_id, date_trunc('month', activity_date)::DATE AS month_start,
           sum(active_seconds)::BIGINT AS active_seconds
    FROM days GROUP BY ALL
)"""


def _load_session_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_session_pieces(read_table(spark, data_dir, "state_intervals"))


def fleet_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct active machines and mean and peak concurrency for each hour."""
    return capacity.compute_hourly_availability(_load_session_pieces(spark, data_dir))


FLEET_HOURLY_AVAILABILITY_SQL = f"""WITH {SESSION_HOURS_CTE},
steps AS (
    SELECT hour_epoch, greatest(s, hour_epoch) AS moment, 1 AS step FROM hours
    UNION ALL SELECT hour_epoch, e, -1 FROM hours
),
peaks AS (
    SELECT hour_epoch, max(up)::BIGINT AS peak_up
    FROM (SELECT *, sum(step) OVER (PARTITION BY hour_epoch ORDER BY moment) AS up FROM steps)
    GROUP BY hour_epoch
)
SELECT hour_epoch, count(DISTINCT node_id) AS machines, sum(seconds)::BIGINT AS active_seconds,
       sum(seconds) / 3600 AS mean_up, peak_up
FROM hours JOIN peaks USING (hour_epoch) GROUP BY hour_epoch, peak_up"""


def weekly_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fleet's active time and session starts by weekday and hour of day."""
    return capacity.compute_weekly_seasonality(_load_session_pieces(spark, data_dir))


WEEKLY_RHYTHM_SQL = f"""WITH {SESSION_HOURS_CTE},
slots AS (
    SELECT *, isodow(make_timestamp(hour_epoch * 1000000)) AS weekday,
           hour(make_timestamp(hour_epoch * 1000000)) AS hour_of_day
    FROM hours
),
totals AS (
    SELECT weekday::INT AS weekday, hour_of_day::INT AS hour_of_day,
           coalesce(sum(seconds), 0)::BIGINT AS active_seconds,
           count(*) FILTER (s >= hour_epoch) AS sessions_started
    FROM (SELECT i // 24 + 1 AS weekday, i % 24 AS hour_of_day FROM range(168) r(i))
    LEFT JOIN slots USING (weekday, hour_of_day) GROUP BY ALL
)
SELECT *, active_seconds / nullif(sum(active_seconds) OVER (), 0) AS share FROM totals"""


def mass_outages(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Detect hours in which at least 20% of the running machines (minimum three) went down."""
    return capacity.detect_mass_outages(
        _load_session_pieces(spark, data_dir), trace_close
    )


MASS_OUTAGES_SQL = f"""WITH {SESSION_HOURS_CTE}
SELECT hour_epoch, count(*) AS machines_up,
       count(*) FILTER (e <= hour_epoch + 3600 AND e < {TRACE_END_EPOCH}) AS machines_lost,
       machines_lost / machines_up AS lost_share
FROM hours WHERE s <= hour_epoch GROUP BY hour_epoch
HAVING machines_lost >= 3 AND 5 * machines_lost >= machines_up"""


def outage_recovery(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Count the machines that recovered within 1, 6 and 24 hours for each mass outage."""
    return reliability.compute_outage_recovery(
        _load_session_pieces(spark, data_dir), trace_close
    )


OUTAGE_RECOVERY_SQL = f"""WITH {SESSION_HOURS_CTE},
running AS (
    SELECT hour_epoch, later.gap AS downtime,
           hours.e <= hour_epoch + 3600 AND hours.e < {TRACE_END_EPOCH} AS lost
    FROM hours LEFT JOIN sessions AS later
        ON later.node_id = hours.node_id AND later.session_no = hours.session_no + 1
    WHERE hours.s <= hour_epoch
)
SELECT hour_epoch, count(*) FILTER (lost) AS machines_lost,
       count(*) FILTER (lost AND downtime <= 3600) AS back_in_1h,
       count(*) FILTER (lost AND downtime <= 21600) AS back_in_6h,
       count(*) FILTER (lost AND downtime <= 86400) AS back_in_24h,
       count(*) FILTER (lost AND downtime IS NULL) AS never_back
FROM running GROUP BY hour_epoch HAVING machines_lost >= 3 AND 5 * machines_lost >= count(*)"""


def job_completion_odds(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Estimate the probability that a 1- to 168-hour job finishes before its machine goes down."""
    return reliability.estimate_job_completion_probability(
        merge_session_pieces(_load_session_pieces(spark, data_dir)), trace_close
    )


JOB_COMPLETION_ODDS_SQL = f"""WITH {SESSIONS_CTE},
trials AS (
    SELECT *, least(e - 1, {TRACE_END_EPOCH} - 3600 * job_hours) AS last_start
    FROM (SELECT s, e, unnest([1, 4, 8, 24, 72, 168]) AS job_hours FROM sessions)
)
SELECT job_hours, sum(greatest(last_start - s + 1, 0))::BIGINT AS start_seconds,
       sum(greatest(least(last_start, e - 3600 * job_hours) - s + 1, 0))::BIGINT
           AS completing_seconds,
       completing_seconds / nullif(start_seconds, 0) AS completion_odds
FROM trials GROUP BY job_hours"""


def monthly_top_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by active time for each month."""
    return monthly.rank_monthly_top_machines(
        monthly.aggregate_machine_months(_load_session_pieces(spark, data_dir))
    )


MONTHLY_TOP_MACHINES_SQL = f"""WITH {_SESSION_MONTHS}
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY active_seconds DESC, node_id))::INT
           AS place,
       node_id, active_seconds,
       100 * active_seconds / (86400 * day(last_day(month_start))) AS utilization_pct
FROM months QUALIFY place <= 5"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of machines grouped by first active month."""
    return monthly.compute_cohort_retention(
        monthly.aggregate_machine_months(_load_session_pieces(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""WITH {_SESSION_MONTHS},
cohorts AS (
    SELECT node_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_machines
    FROM months GROUP BY node_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
       cohort_machines, count(*) AS active_machines, sum(active_seconds)::BIGINT AS active_seconds,
       count(*) / cohort_machines AS retention
FROM months JOIN cohorts USING (node_id) GROUP BY cohort_month, month_start, cohort_machines"""


def machine_survival(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of machine lifetimes in the fleet."""
    return reliability.estimate_machine_survival(
        read_table(spark, data_dir, "state_intervals"), trace_close
    )


MACHINE_SURVIVAL_SQL = f"""WITH {SESSIONS_CTE},
lives AS (
    SELECT (max(e) - min(s)) // 86400 AS lifetime_days, {TRACE_END_EPOCH} - max(e) > 30 * 86400 AS gone
    FROM sessions GROUP BY node_id
),
steps AS (
    SELECT lifetime_days, (sum(count(*)) OVER (ORDER BY lifetime_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (gone) AS departed, count(*) FILTER (NOT gone) AS censored
    FROM lives GROUP BY lifetime_days
)
SELECT *, product(1 - departed / at_risk) OVER (ORDER BY lifetime_days) AS survival FROM steps"""


def co_failure_groups(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Find connected components of machines that repeatedly go down in the same second."""
    return co_failure.find_co_failure_groups(
        _load_session_pieces(spark, data_dir), trace_close
    )


CO_FAILURE_GROUPS_SQL = f"""WITH RECURSIVE {SESSIONS_CTE},
stops AS (
    SELECT node_id, e, count(*) OVER (PARTITION BY node_id) AS total
    FROM sessions WHERE e < {TRACE_END_EPOCH}
),
links AS (
    SELECT a.node_id, b.node_id AS other
    FROM stops a JOIN stops b ON a.e = b.e AND a.node_id <> b.node_id
    GROUP BY ALL HAVING count(*) >= 3 AND 20 * count(*) >= max(greatest(a.total, b.total))
),
reachable AS (
    SELECT node_id, other FROM links
    UNION SELECT r.node_id, l.other FROM reachable r JOIN links l ON l.node_id = r.other
)
SELECT node_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.node_id = reachable.node_id) AS link_count
FROM reachable GROUP BY node_id"""


def rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines by their hour-of-day availability pattern."""
    return clusters.rhythm_clusters(_load_session_pieces(spark, data_dir))


def complementary_machine_groups(
    spark: SparkSession, data_dir: str, planned_at: int = LAST_TWO_WEEKS_START_EPOCH
) -> DataFrame:
    """Build small high-availability groups of intermittent machines; test on the next two weeks."""
    return build_complementary_groups(
        read_table(spark, data_dir, "state_intervals"), planned_at
    )
