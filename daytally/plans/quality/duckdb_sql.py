"""DuckDB SQL reference queries for the data quality jobs."""

from daytally.plans.duckdb_sql import (
    AGE_SQL,
    CODES_SQL,
    EPISODES_SQL,
    HOURS_SQL,
    LABELS_SQL,
    LAYOUT_SQL,
    RESPONDENT_SUMMARY_SQL,
    RESPONDENTS_SQL,
    ROUNDED_HOURS_SQL,
    ROW_SUMMARY_SQL,
    SEX_SQL,
    WORKING_SQL,
    unpivot_activities_sql,
    class_sql,
    unpivot_classes_sql,
    render_per_class,
)

_ALL_CELLS = """(
    FROM (SELECT tucaseid, COLUMNS(* EXCLUDE (tucaseid))::DOUBLE FROM diaries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tucaseid))))
)"""

IMPLAUSIBLE_DAYS_SQL = f"""
SELECT tucaseid, working, sex, age, {HOURS_SQL}, (primary_needs_min + work_min + other_min) / 60 AS total_hours
FROM {ROW_SUMMARY_SQL} WHERE primary_needs_min + work_min + other_min NOT BETWEEN 1 AND 1445
"""

UNUSUAL_DAYS_SQL = f"""
SELECT tucaseid, activity_class, working, sex, age, minutes / 60 AS class_hours, total / n / 60 AS group_mean,
    (minutes - total / n) / deviation AS z_score
FROM (
    SELECT *, count(*) OVER peers AS n, sum(minutes) OVER peers AS total,
        sum(minutes::HUGEINT * minutes) OVER peers AS squares, stddev_samp(minutes) OVER peers AS deviation
    FROM {unpivot_classes_sql(RESPONDENT_SUMMARY_SQL)} WHERE minutes IS NOT NULL
    WINDOW peers AS (PARTITION BY working, sex, age, activity_class)
)
WHERE (n * minutes - total) * (n * minutes - total) * (n - 1) > 9 * n * (n * squares - total * total)
"""

COLUMN_PROFILE_SQL = f"""
SELECT column_name, count(tucaseid) - count(cell) AS null_count, count(*) FILTER (cell = 0) AS zero_count,
    count(*) FILTER (cell < 0) AS negative_count, min(cell) AS min_value, max(cell) AS max_value,
    avg(cell) AS mean_value, stddev_samp(cell) AS stddev_value
FROM {LAYOUT_SQL} LEFT JOIN {_ALL_CELLS} USING (column_name) WHERE column_name <> 'tucaseid' GROUP BY column_name
"""

CODEBOOK_VIOLATIONS_SQL = f"""
SELECT column_name, cell::INT AS bad_value, count(DISTINCT tucaseid) AS respondents, min(tucaseid) AS first_tucaseid
FROM {_ALL_CELLS} answer JOIN {LAYOUT_SQL} USING (column_name)
WHERE column_type = 'INTEGER' AND column_name NOT IN (FROM {CODES_SQL}) AND cell IS NOT NULL
    AND column_name IN (SELECT column_name FROM answer_ranges)
    AND NOT EXISTS (
        FROM answer_ranges allowed
        WHERE allowed.column_name = answer.column_name AND cell BETWEEN low_value AND high_value
    )
GROUP BY column_name, cell
"""

BUCKET_AUDIT_SQL = f"""
SELECT source_column, raw_value, bucket, count(*) AS diary_rows, count(*) FILTER (telfs <= 4) AS kept_rows
FROM (
    SELECT 'telfs' AS source_column, telfs AS raw_value, {WORKING_SQL} AS bucket, telfs FROM diaries
    UNION ALL SELECT 'tesex', tesex, {SEX_SQL}, telfs FROM diaries
    UNION ALL SELECT 'teage', teage, {AGE_SQL}, telfs FROM diaries
)
GROUP BY ALL
"""

FILL_MISSING_MINUTES_SQL = f"""
WITH cells AS (
    SELECT tucaseid, code, CASE WHEN minutes < 0 THEN 0 ELSE minutes END AS minutes FROM {unpivot_activities_sql(RESPONDENTS_SQL)}
)
SELECT tucaseid, code AS activity_code,
    unfilled * coalesce(weight / nullif(sum(weight) OVER gaps, 0), 1 / count(*) OVER gaps) AS filled_minutes
FROM cells
JOIN (SELECT code, coalesce(avg(minutes), 0) AS weight FROM cells GROUP BY code) USING (code)
JOIN (SELECT tucaseid, greatest(1440 - coalesce(sum(minutes), 0), 0) AS unfilled FROM cells GROUP BY ALL)
    USING (tucaseid)
WHERE minutes IS NULL WINDOW gaps AS (PARTITION BY tucaseid)
"""

REPAIRED_REPORT_SQL = f"""
WITH days AS (
    SELECT row_no, working, sex, age,
        {render_per_class("sum(coalesce(minutes, filled_minutes)) FILTER (activity_class = '{c}') AS {c}_min")}
    FROM (
        SELECT *, code AS activity_code, {class_sql("code")} AS activity_class
        FROM {unpivot_activities_sql(f"(SELECT row_number() OVER () AS row_no, {LABELS_SQL}, * FROM diaries WHERE telfs <= 4)")}
    )
    LEFT JOIN ({FILL_MISSING_MINUTES_SQL}) USING (tucaseid, activity_code) GROUP BY ALL
)
SELECT working, sex, age, {ROUNDED_HOURS_SQL} FROM days GROUP BY ALL
"""

RECALL_QUALITY_SQL = f"""
SELECT diary_year, count(*) AS respondents, avg(len(codes)) AS episodes_per_day,
    avg((len(codes) < 5)::INT) AS thin_day_share,
    avg(([code FOR code IN codes IF code LIKE 't010101%'] = [])::INT) AS no_sleep_share,
    avg(([code FOR code IN codes IF code LIKE 't11%'] = [])::INT) AS no_meal_share,
    1 - sum(coded) / sum(len(codes)) AS uncoded_episode_share, sum(heaped) / sum(len(codes)) AS heaped_episode_share
FROM (
    SELECT year(min(started_at))::INT AS diary_year, list(activity_code) AS codes,
        count(*) FILTER (regexp_full_match(activity_code, 't[0-9]{{6}}')) AS coded,
        count(*) FILTER (duration_min IN range(30, 1441, 30)) AS heaped
    FROM {EPISODES_SQL} GROUP BY tucaseid
)
GROUP BY diary_year
"""
