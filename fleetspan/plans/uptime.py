"""Per-machine analyses of uptime sessions, with overlaps merged to avoid double counting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetspan.jobs.loading import write_daily_activity
from fleetspan.operators import (
    daily,
    deadlines,
    hindsight,
    neighbours,
    reliability,
    sessions,
)
from fleetspan.plans.dates import BACKTEST_DATES, TRACE_END_EPOCH
from fleetspan.plans.sql_parts import SESSION_DAYS_CTE, SESSIONS_CTE
from fleetspan.runtime import new_scratch_path
from fleetspan.sources.tables import read_table


def _read_session_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.build_session_pieces(read_table(spark, data_dir, "state_intervals"))


def _read_machine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.machine_days(_read_session_pieces(spark, data_dir))


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's numbered uptime sessions and the downtime preceding each one."""
    return sessions.build_sessions(read_table(spark, data_dir, "state_intervals"))


ACTIVE_SESSIONS_SQL = f"""WITH {SESSIONS_CTE}
SELECT node_id, session_no, s AS start_epoch, e AS end_epoch, row_count, gap AS gap_seconds
FROM sessions"""


def overlap_free_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles without double counting, reporting the excess from duplicates and overlaps."""
    return sessions.build_overlap_free_profiles(_read_session_pieces(spark, data_dir))


OVERLAP_FREE_PROFILE_SQL = f"""WITH {SESSIONS_CTE}
SELECT node_id, sum(e - s)::BIGINT AS covered_seconds,
       sum(reported - (e - s))::BIGINT AS surplus_seconds,
       min(s) AS start_epoch, max(e) AS end_epoch,
       24 * sum(e - s) / (max(e) - min(s)) AS avg_hours_per_day,
       max(e) - min(s) >= 25920000 AND 24 * sum(e - s) >= max(e) - min(s) AS qualified
FROM sessions GROUP BY node_id"""


def daily_machine_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write active seconds and sessions started per machine and date, then read the table back."""
    output_path = new_scratch_path(spark, "daily-activity")
    write_daily_activity(read_table(spark, data_dir, "state_intervals"), output_path)
    return spark.read.parquet(output_path)


DAILY_MACHINE_ACTIVITY_SQL = f"""WITH {SESSION_DAYS_CTE}
SELECT node_id, activity_date, active_seconds, sessions_started FROM days"""


def qualified_by_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return machines active on 300+ calendar days that average at least an hour on those days."""
    return daily.qualify_by_active_days(_read_machine_days(spark, data_dir))


QUALIFIED_BY_ACTIVE_DAYS_SQL = f"""WITH {SESSION_DAYS_CTE}
SELECT node_id, count(*) AS active_days, sum(active_seconds)::BIGINT AS active_seconds,
       sum(active_seconds) / count(*) / 3600 AS hours_per_active_day,
       min(s) AS start_epoch, max(e) AS end_epoch
FROM days GROUP BY node_id HAVING count(*) >= 300 AND sum(days.active_seconds) >= 3600 * count(*)"""


def best_300_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's most active 300-day window and flag whether it averages 1+ hours/day."""
    return daily.find_most_active_window(_read_machine_days(spark, data_dir))


BEST_300_DAY_WINDOW_SQL = f"""WITH {SESSION_DAYS_CTE},
windows AS (
    SELECT node_id, activity_date AS window_start,
           (sum(active_seconds) OVER ahead)::BIGINT AS active_seconds,
           count(*) OVER ahead AS active_days
    FROM days
    WINDOW ahead AS (PARTITION BY node_id ORDER BY day RANGE BETWEEN CURRENT ROW AND 299 FOLLOWING)
)
SELECT *, active_seconds >= 1080000 AS meets_average FROM windows
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY active_seconds DESC, window_start) = 1"""


def longest_daily_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's longest streak of consecutive days with at least an hour of uptime."""
    return daily.find_longest_streak(_read_machine_days(spark, data_dir))


LONGEST_DAILY_STREAK_SQL = f"""WITH {SESSION_DAYS_CTE},
streaks AS (
    SELECT node_id, count(*) AS streak_days, min(activity_date) AS first_day,
           max(activity_date) AS last_day
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY node_id ORDER BY day) AS streak
        FROM days WHERE active_seconds >= 3600
    ) GROUP BY node_id, streak
)
SELECT node_id, (sum(streak_days) OVER (PARTITION BY node_id))::BIGINT AS good_days,
       count(*) OVER (PARTITION BY node_id) AS streak_count, streak_days, first_day, last_day
FROM streaks
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY streak_days DESC, first_day) = 1"""


def availability_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change point for each machine whose mean daily uptime shifted by 2+ hours."""
    return daily.detect_availability_shift(_read_machine_days(spark, data_dir))


AVAILABILITY_SHIFT_SQL = f"""WITH {SESSION_DAYS_CTE},
series AS (
    SELECT node_id, day, coalesce(active_seconds, 0) AS seconds
    FROM (SELECT node_id, unnest(range(min(day), max(day) + 1)) AS day FROM days GROUP BY node_id)
    LEFT JOIN days USING (node_id, day)
),
cuts AS (
    SELECT node_id, day + 1 AS later_day,
           count(*) OVER so_far AS n1, sum(seconds) OVER so_far AS s1,
           count(*) OVER whole - n1 AS n2, sum(seconds) OVER whole - s1 AS s2
    FROM series
    WINDOW whole AS (PARTITION BY node_id), so_far AS (PARTITION BY node_id ORDER BY day)
),
best AS (
    SELECT *, abs(s1 * n2 - s2 * n1) AS contrast FROM cuts WHERE n1 >= 14 AND n2 >= 14
    QUALIFY row_number() OVER (
        PARTITION BY node_id ORDER BY contrast * contrast * 1000000 // (n1 * n2) DESC, later_day
    ) = 1
)
SELECT node_id, DATE '1970-01-01' + later_day::INT AS shift_date,
       s1 / n1 / 3600 AS hours_before, s2 / n2 / 3600 AS hours_after
FROM best WHERE contrast >= 7200 * n1 * n2"""


def failure_repair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure count, uptime and repair time statistics for each machine."""
    return reliability.compute_failure_repair_stats(active_sessions(spark, data_dir))


FAILURE_REPAIR_STATS_SQL = f"""WITH {SESSIONS_CTE}
SELECT node_id, count(gap) AS failures, avg(e - s) AS mean_up_seconds,
       max(e - s) AS longest_up_seconds, avg(gap) AS mean_down_seconds,
       median(gap)::DOUBLE AS median_down_seconds, max(gap) AS longest_down_seconds,
       sum(e - s) / (sum(e - s) + coalesce(sum(gap), 0)) AS availability
FROM sessions GROUP BY node_id"""


def uptime_weibull_fit(
    spark: SparkSession, data_dir: str, trace_close: int = TRACE_END_EPOCH
) -> DataFrame:
    """Fit a Weibull model per machine to show whether hazard rate rises or falls with uptime."""
    return reliability.fit_uptime_weibull(active_sessions(spark, data_dir), trace_close)


def qualification_backtest(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKTEST_DATES
) -> DataFrame:
    """Compare uptime of qualified and unqualified machines in the 30 days after each as-of date."""
    return hindsight.backtest_qualification(
        read_table(spark, data_dir, "state_intervals"), dates
    )


QUALIFICATION_BACKTEST_SQL = f"""WITH {SESSIONS_CTE},
cutoffs AS (
    SELECT day::DATE AS as_of, epoch(day)::BIGINT AS t
    FROM generate_series(DATE '2022-11-01', DATE '2023-06-01', INTERVAL 1 MONTH) months(day)
),
past AS (
    SELECT node_id, as_of, sum(greatest(least(e, t) - s, 0)) AS seconds,
           max(least(e, t)) - min(s) AS span
    FROM active JOIN cutoffs ON s < t GROUP BY ALL
),
deliveries AS (
    SELECT node_id, as_of, sum(least(e, t + 2592000) - greatest(s, t)) AS delivered
    FROM sessions JOIN cutoffs ON e > t AND s < t + 2592000 GROUP BY ALL
)
SELECT as_of, span >= 25920000 AND 24 * seconds >= span AS qualified, count(*) AS machines,
       count(*) FILTER (delivered >= 108000) AS delivering_machines,
       count(*) FILTER (delivered IS NULL) AS absent_machines,
       coalesce(sum(delivered), 0)::BIGINT AS delivered_seconds
FROM past LEFT JOIN deliveries USING (node_id, as_of) GROUP BY ALL"""


def best_save_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each machine's best checkpoint interval and its gain over the best fleet-wide one."""
    return hindsight.find_best_checkpoint_interval(
        sessions.merge_session_pieces(_read_session_pieces(spark, data_dir))
    )


BEST_SAVE_INTERVAL_SQL = f"""WITH {SESSIONS_CTE},
tried AS (
    SELECT node_id, m, sum(e - s)::BIGINT AS up, sum((e - s) // (60 * m + 60))::BIGINT * 60 AS saves
    FROM (SELECT *, unnest([5, 15, 30, 60, 120, 240, 480]) AS m FROM sessions) GROUP BY ALL
),
fleet AS (SELECT m FROM tried GROUP BY m ORDER BY sum(saves * m) DESC, m LIMIT 1)
SELECT node_id, own.m AS best_minutes, own.saves * own.m AS kept_seconds,
       own.saves AS saving_seconds, own.up - own.saves * (own.m + 1) AS lost_seconds,
       common.m AS fleet_minutes, own.saves * own.m - common.saves * common.m AS gain_seconds
FROM tried own JOIN (FROM tried JOIN fleet USING (m)) common USING (node_id)
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY own.saves * own.m DESC, own.m) = 1"""


def similar_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five nearest neighbours by active hours for machines with at least a week of uptime."""
    return neighbours.find_similar_machines(_read_session_pieces(spark, data_dir))


def task_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deadlines that 50% and 90% of tasks would have met, by month and task size."""
    return deadlines.compute_monthly_deadlines(
        deadlines.compute_task_turnarounds(_read_session_pieces(spark, data_dir))
    )


TASK_DEADLINES_SQL = f"""WITH {SESSION_DAYS_CTE},
progress AS (SELECT *, sum(e - s) OVER (PARTITION BY node_id ORDER BY s) AS done FROM sessions),
tasks AS (
    SELECT node_id, date_trunc('month', activity_date)::DATE AS month_start, work_hours, started,
           done_before + 3600 * work_hours AS needed
    FROM (SELECT *, greatest(s, 86400 * day) AS started, sum(active_seconds)
              OVER (PARTITION BY node_id ORDER BY day) - active_seconds AS done_before FROM days),
         unnest([1, 8, 24, 168]) AS sizes(work_hours)
),
ranked AS (
    SELECT month_start, work_hours, (e - (done - needed) - started)::BIGINT AS turnaround,
           count(*) OVER (PARTITION BY month_start, work_hours) AS n,
           count(*) OVER (PARTITION BY month_start, work_hours ORDER BY turnaround NULLS LAST)
               AS met
    FROM tasks ASOF LEFT JOIN progress ON tasks.node_id = progress.node_id AND needed <= done
)
SELECT month_start, work_hours, count(*) AS tasks, count(turnaround) AS finished_tasks,
       min(turnaround) FILTER (2 * met >= n) AS deadline_50_seconds,
       min(turnaround) FILTER (10 * met >= 9 * n) AS deadline_90_seconds
FROM ranked GROUP BY ALL"""
