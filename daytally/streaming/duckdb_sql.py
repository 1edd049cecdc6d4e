"""DuckDB reference queries for the results of the streaming jobs once all input has been processed."""

from daytally.plans.duckdb_sql import (
    DELIVERED_SUMMARY_SQL,
    EPISODES_SQL,
    HOURS_SQL,
    REVISED_SUMMARY_SQL,
    ROUNDED_HOURS_SQL,
    ROW_SUMMARY_SQL,
    class_sql,
)

LIVE_REPORT_SQL = f"""
SELECT working, sex, age, count(*) AS diary_rows, {ROUNDED_HOURS_SQL} FROM {ROW_SUMMARY_SQL} GROUP BY ALL
"""

LIVE_SUMMARY_SQL = f"SELECT line_id, tucaseid, working, sex, age, {HOURS_SQL} FROM {DELIVERED_SUMMARY_SQL}"

ROLLING_CLASS_MINUTES_SQL = f"""
SELECT window_start, activity_class, count(*) AS episode_count, sum(duration_min)::BIGINT AS total_minutes FROM (
    SELECT date_trunc('week', started_at)::DATE - unnest([0, 7, 14, 21]) AS window_start,
        {class_sql("activity_code")} AS activity_class, duration_min
    FROM {EPISODES_SQL} WHERE started_at IS NOT NULL AND duration_min BETWEEN 1 AND 1440
)
GROUP BY ALL
"""

COMPLETED_DAYS_SQL = f"""
WITH running AS (
    SELECT *, sum(duration_min) OVER (PARTITION BY tucaseid ORDER BY received_at) AS so_far
    FROM {EPISODES_SQL} WHERE duration_min BETWEEN 1 AND 1440
)
SELECT tucaseid, count(*) AS episode_count, sum(duration_min)::BIGINT AS total_minutes, completed_at,
    count(*) FILTER (received_at > completed_at) AS later_episodes
FROM running
LEFT JOIN (SELECT tucaseid, min(received_at) AS completed_at FROM running WHERE so_far >= 1440 GROUP BY ALL)
    USING (tucaseid)
GROUP BY tucaseid, completed_at
"""

REVISED_REPORT_SQL = f"""
SELECT working, sex, age, count(*) AS respondents, {ROUNDED_HOURS_SQL} FROM {REVISED_SUMMARY_SQL} GROUP BY ALL
"""
