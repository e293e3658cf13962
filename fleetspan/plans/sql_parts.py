"""Common table expressions (CTEs) shared by the analysis SQL queries."""

# Check isfinite explicitly: Parquet statistics ignore NaN, and DuckDB optimizes away a range
# predicate when the statistics suggest that it always holds.
VALID_TIMES_PREDICATE = "isfinite(start_time + end_time) AND abs(start_time) <= 1e10 AND abs(end_time) <= 1e10"

VALID_ROWS_CTE = f"""
usable AS (
    SELECT *, try_cast(trunc(start_time) AS BIGINT) AS s, try_cast(trunc(end_time) AS BIGINT) AS e
    FROM trace WHERE node_id IS NOT NULL AND {VALID_TIMES_PREDICATE}
),
active AS (SELECT * FROM usable WHERE event_type = '1')"""

TRACE_PROFILES_CTE = f"""{VALID_ROWS_CTE},
activity AS (
    SELECT node_id, count(*) AS interval_count, count(*) FILTER (e < s) AS reversed_count,
           sum(e - s)::BIGINT AS total_seconds, sum(greatest(e - s, 0))::BIGINT AS active_seconds,
           min(s) AS start_epoch, max(e) AS end_epoch, max(e) - min(s) AS span_seconds
    FROM active GROUP BY node_id
),
profiles AS (
    SELECT node_id,
           ((480000 * active_seconds::HUGEINT + span_seconds) // (2 * span_seconds)) / 1e4
               AS avg_hours_per_day,
           ((span_seconds + 432) // 864) / 1e2 AS active_span_days, start_epoch, end_epoch,
           span_seconds >= 25920000 AND 24 * active_seconds >= span_seconds AS qualified
    FROM activity WHERE span_seconds > 0
)"""

STORED_ACTIVITY_CTE = f"trace AS (SELECT * FROM state_intervals), {TRACE_PROFILES_CTE}"

SESSIONS_CTE = f"""trace AS (SELECT * FROM state_intervals), {VALID_ROWS_CTE},
ranges AS (SELECT node_id, s, e, count(*) AS copies FROM active WHERE e > s GROUP BY ALL),
reached AS (
    SELECT *, max(e) OVER (
        PARTITION BY node_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach FROM ranges
),
numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR s > reach)
        OVER (PARTITION BY node_id ORDER BY s, e) AS session_no
    FROM reached
),
sessions AS (
    SELECT node_id, session_no, min(s) AS s, max(e) AS e, sum(copies)::BIGINT AS row_count,
           sum(copies * (e - s))::BIGINT AS reported,
           min(s) - lag(max(e)) OVER (PARTITION BY node_id ORDER BY session_no) AS gap
    FROM numbered GROUP BY node_id, session_no
)"""

SESSION_DAYS_CTE = f"""{SESSIONS_CTE},
days AS (
    SELECT node_id, day, DATE '1970-01-01' + day::INT AS activity_date,
           sum(least(e, 86400 * (day + 1)) - greatest(s, 86400 * day))::BIGINT AS active_seconds,
           count(*) FILTER (s >= 86400 * day) AS sessions_started, min(s) AS s, max(e) AS e
    FROM (
        SELECT *, unnest(range(floor(s / 86400)::BIGINT, ceil(e / 86400)::BIGINT)) AS day
        FROM sessions
    ) GROUP BY node_id, day
)"""

SESSION_HOURS_CTE = f"""{SESSIONS_CTE},
hours AS (
    SELECT *, least(e, hour_epoch + 3600) - greatest(s, hour_epoch) AS seconds
    FROM (
        SELECT *, 3600 * unnest(range(floor(s / 3600)::BIGINT, ceil(e / 3600)::BIGINT))
            AS hour_epoch
        FROM sessions
    )
)"""

_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPACE = r"[ \t\n\v\f\r]"

LINE_TOKENS_CTE = f"""
tokens AS (
    SELECT *, starts_with(line, '#') AS is_comment,
           regexp_full_match(line, '{_SPACE}*') AS is_blank,
           regexp_split_to_array(regexp_replace(line, '{_SPACE}+$', ''), '{_SPACE}+') AS t
    FROM lines
),
parsed AS (
    SELECT *, NOT is_comment AND len(t) >= 5 AS has_fields, t[3] AS event_type,
           if(regexp_full_match(t[2], {_INTEGER_PATTERN}), try_cast(t[2] AS BIGINT), NULL) AS node_id,
           if(regexp_full_match(t[4], {_DECIMAL_PATTERN}) AND abs(try_cast(t[4] AS DOUBLE)) <= 1e10,
              try_cast(t[4] AS DOUBLE), NULL) AS start_time,
           if(regexp_full_match(t[5], {_DECIMAL_PATTERN}) AND abs(try_cast(t[5] AS DOUBLE)) <= 1e10,
              try_cast(t[5] AS DOUBLE), NULL) AS end_time
    FROM tokens
),
trace AS (
    SELECT line_id, file_name, node_id, event_type, start_time, end_time FROM parsed
    WHERE has_fields AND node_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
)"""

RAW_TRACE_CTE = f"lines AS (SELECT * FROM trace_lines), {LINE_TOKENS_CTE}"
VETTED_TRACE_CTE = f"lines AS (SELECT * FROM vetted_lines), {LINE_TOKENS_CTE}"

PROFILE_CELLS_CTE = f"""
cells AS (
    SELECT line_id, file_name,
           [regexp_replace(x, '^{_SPACE}+|{_SPACE}+$', '', 'g')
            FOR x IN string_split(line, ',')] AS c
    FROM profile_lines
    WHERE NOT regexp_full_match(line, '{_SPACE}*') AND NOT starts_with(line, 'node_id,')
),
readings AS (
    SELECT *, [if(regexp_full_match(x, {_INTEGER_PATTERN}), try_cast(x AS BIGINT), NULL) FOR x IN c] AS i,
           [if(regexp_full_match(x, {_DECIMAL_PATTERN}) AND isfinite(try_cast(x AS DOUBLE)),
               try_cast(x AS DOUBLE), NULL) FOR x IN c] AS d
    FROM cells
),
exported AS (
    SELECT line_id, file_name, i[1] AS node_id, d[2] AS avg_hours_per_day, d[3] AS active_span_days,
           i[4] AS start_epoch, i[5] AS end_epoch,
           len(c) > 5 OR list_count([i[1], d[2], d[3], i[4], i[5]])
               < len([x FOR x IN c IF x NOT IN ('', 'NaN')]) AS unreadable
    FROM readings
)"""

FLEET_CTE = """
fleet AS (
    SELECT node_id, if(isfinite(active_span_days), active_span_days, NULL) AS active_span_days,
           if(isfinite(avg_hours_per_day), avg_hours_per_day / 24 * 100, NULL) AS utilization_pct,
           (start_epoch - min(start_epoch) OVER ()) / 86400 AS start_day_offset
    FROM saved_profiles
)"""

ENRICHED_CTE = f"""{FLEET_CTE},
enriched AS (
    SELECT * EXCLUDE (edges, n), CASE
        WHEN n < 4 THEN 'Geral'
        WHEN active_span_days <= edges[1] THEN 'Q1 (Curto)'
        WHEN active_span_days <= edges[2] THEN 'Q2 (Médio)'
        WHEN active_span_days <= edges[3] THEN 'Q3 (Longo)'
        WHEN active_span_days > edges[3] THEN 'Q4 (Muito Longo)'
    END AS lifespan_quartile
    FROM (
        SELECT *, (SELECT count(*) FROM fleet) AS n,
               (SELECT quantile_cont(active_span_days, [0.25, 0.5, 0.75]) FROM fleet) AS edges
        FROM fleet
    )
)"""

FEATURES_CTE = f"""{FLEET_CTE},
features AS (
    SELECT * FROM fleet WHERE active_span_days + utilization_pct + start_day_offset IS NOT NULL
    QUALIFY count(*) OVER () >= 5
)"""
