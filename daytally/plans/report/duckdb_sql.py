"""DuckDB SQL reference queries for the report jobs."""

from daytally.plans.duckdb_sql import (
    CODES_SQL,
    DELIVERED_SUMMARY_SQL,
    HOURS_SQL,
    LABELS_SQL,
    MEAN_HOURS_SQL,
    RESPONDENT_SUMMARY_SQL,
    ROUNDED_HOURS_SQL,
    ROW_SUMMARY_SQL,
    unpivot_activities_sql,
    unpivot_classes_sql,
)

_COMPLETE_ROWS = f"(FROM {ROW_SUMMARY_SQL} WHERE primary_needs_min + work_min + other_min IS NOT NULL)"

SUMMARY_ROWS_SQL = f"SELECT working, sex, age, {HOURS_SQL} FROM {ROW_SUMMARY_SQL}"

TIME_USE_REPORT_SQL = f"SELECT working, sex, age, {ROUNDED_HOURS_SQL} FROM {ROW_SUMMARY_SQL} GROUP BY ALL ORDER BY ALL"

DELIVERED_LINES_REPORT_SQL = f"""
SELECT working, sex, age, {ROUNDED_HOURS_SQL} FROM {DELIVERED_SUMMARY_SQL} GROUP BY ALL ORDER BY ALL
"""

TYPED_SUMMARY_SQL = (
    f"SELECT tucaseid, working, sex, age, {HOURS_SQL} FROM {_COMPLETE_ROWS}"
)

TYPED_REPORT_SQL = f"SELECT working, sex, age, {ROUNDED_HOURS_SQL} FROM {_COMPLETE_ROWS} GROUP BY ALL ORDER BY ALL"

REPORT_ALL_MARGINS_SQL = f"""
SELECT * REPLACE (coalesce(working, 'all') AS working, coalesce(sex, 'all') AS sex, coalesce(age, 'all') AS age)
FROM (
    SELECT working, sex, age, count(*) AS diary_rows, {ROUNDED_HOURS_SQL}
    FROM {ROW_SUMMARY_SQL} GROUP BY CUBE (working, sex, age) HAVING count(*) > 0
)
"""

LONGEST_WORK_DAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY work_min DESC, tucaseid)::INT AS row_no, tucaseid, working, sex, age, {HOURS_SQL}
FROM {RESPONDENT_SUMMARY_SQL} WHERE work_min IS NOT NULL ORDER BY row_no LIMIT 20
"""

NEEDS_VERSUS_REST_SQL = f"""
SELECT count(*) AS diary_rows, avg(primary_needs_min) / 60 AS needs_hours, avg(work_min + other_min) / 60 AS rest_hours,
    needs_hours / nullif(needs_hours + rest_hours, 0) AS needs_share
FROM {_COMPLETE_ROWS}
"""


def _means_cte(group_col: str, minutes_col: str) -> str:
    return f"""means AS (
        SELECT {group_col}, count(*) AS diary_rows, avg({minutes_col}) / 60 AS mean_hours
        FROM {ROW_SUMMARY_SQL} WHERE {minutes_col} IS NOT NULL GROUP BY ALL
    )"""


WORK_BY_SEX_SQL = f"""
WITH {_means_cte("sex", "work_min")}
SELECT a.*, a.mean_hours - b.mean_hours AS gap_hours FROM means a LEFT JOIN means b ON a.sex <> b.sex
"""

NEEDS_BY_AGE_SQL = f"""
WITH {_means_cte("age", "primary_needs_min")}
SELECT a.*, a.mean_hours - b.mean_hours AS change_hours
FROM means a LEFT JOIN means b ON b.age = CASE a.age WHEN 'active' THEN 'young' WHEN 'elder' THEN 'active' END
"""

LEISURE_BY_WORKING_SQL = f"""
WITH {_means_cte("working", "other_min")}
SELECT a.*, a.mean_hours - b.mean_hours AS gap_hours FROM means a LEFT JOIN means b ON a.working <> b.working
"""

ELDER_MEN_VERSUS_WOMEN_SQL = f"""
SELECT activity_class, avg(minutes) FILTER (sex = 'male') / 60 AS male_hours,
    avg(minutes) FILTER (sex = 'female') / 60 AS female_hours, male_hours - female_hours AS gap_hours
FROM (SELECT unnest(['primary_needs', 'work', 'other']) AS activity_class)
LEFT JOIN (FROM {unpivot_classes_sql(ROW_SUMMARY_SQL)} WHERE age = 'elder') USING (activity_class)
GROUP BY activity_class
"""

LEISURE_ELDER_VERSUS_ACTIVE_SQL = f"""
SELECT count(other_min) FILTER (age = 'elder') AS elder_rows, count(other_min) FILTER (age = 'active') AS active_rows,
    avg(other_min) FILTER (age = 'elder') / 60 AS elder_hours,
    avg(other_min) FILTER (age = 'active') / 60 AS active_hours, elder_hours - active_hours AS gap_hours
FROM {ROW_SUMMARY_SQL}
"""

WORK_OF_ACTIVE_EMPLOYED_SQL = f"""
SELECT count(work_min) AS diary_rows, avg(work_min) / 60 AS mean_hours, count(*) FILTER (work_min > 0) AS days_worked,
    avg(work_min) FILTER (work_min > 0) / 60 AS mean_hours_when_worked
FROM {ROW_SUMMARY_SQL} WHERE working = 'working' AND age = 'active'
"""

YEARLY_TREND_SQL = f"""
WITH means AS (
    SELECT tuyear, working, sex, age, activity_class, count(*) AS diary_rows, avg(minutes) / 60 AS mean_hours
    FROM {unpivot_classes_sql(ROW_SUMMARY_SQL)} WHERE tuyear IS NOT NULL AND minutes IS NOT NULL GROUP BY ALL
)
SELECT a.*,
    CASE WHEN abs(a.mean_hours - b.mean_hours) <= 1e-9 THEN 0 ELSE a.mean_hours - b.mean_hours END AS change_hours
FROM means a LEFT JOIN (SELECT * REPLACE (tuyear + 1 AS tuyear) FROM means) b
    USING (tuyear, working, sex, age, activity_class)
"""

TREND_DECOMPOSITION_SQL = f"""
WITH days AS (FROM {unpivot_classes_sql(ROW_SUMMARY_SQL)} WHERE tuyear IS NOT NULL AND minutes IS NOT NULL), years AS (
    SELECT tuyear, activity_class, count(*) AS n, avg(minutes) / 60 AS hours FROM days GROUP BY ALL
), parts AS (
    SELECT tuyear, activity_class, working, sex, age, count(*) / min(n) AS weight, avg(minutes) / 60 AS hours
    FROM days JOIN years USING (tuyear, activity_class) GROUP BY ALL
), inside AS (
    SELECT tuyear, activity_class, sum((a.weight + b.weight) / 2 * (a.hours - b.hours)) AS hours
    FROM parts a JOIN (SELECT * REPLACE (tuyear + 1 AS tuyear) FROM parts) b
        USING (tuyear, activity_class, working, sex, age)
    GROUP BY ALL
)
SELECT tuyear, activity_class, a.hours AS mean_hours, a.hours - b.hours AS change_hours,
    change_hours - coalesce(inside.hours, 0) AS composition_hours, coalesce(inside.hours, 0) AS behavior_hours
FROM years a JOIN (SELECT * REPLACE (tuyear + 1 AS tuyear) FROM years) b USING (tuyear, activity_class)
LEFT JOIN inside USING (tuyear, activity_class)
"""

TYPICAL_WEEK_SQL = f"""
SELECT working, sex, age, activity_class, avg(minutes) FILTER (kind = 'weekday') / 60 AS weekday_hours,
    avg(minutes) FILTER (kind = 'weekend') / 60 AS weekend_hours,
    avg(minutes) FILTER (kind = 'holiday') / 60 AS holiday_hours, 5 * weekday_hours + 2 * weekend_hours AS week_hours
FROM (
    SELECT *, CASE WHEN trholiday = 1 THEN 'holiday' WHEN tudiaryday IN (1, 7) THEN 'weekend'
        WHEN tudiaryday BETWEEN 2 AND 6 THEN 'weekday' END AS kind
    FROM {unpivot_classes_sql(ROW_SUMMARY_SQL)}
)
WHERE kind IS NOT NULL GROUP BY working, sex, age, activity_class
"""

CUMULATIVE_REPORT_SQL = f"""
WITH days AS {ROW_SUMMARY_SQL}
SELECT through_year, working, sex, age, count(*) AS diary_rows, {MEAN_HOURS_SQL}
FROM (SELECT DISTINCT tuyear AS through_year FROM days) JOIN days ON tuyear <= through_year GROUP BY ALL
"""

CUSTOM_SCHEME_REPORT_SQL = f"""
WITH assigned AS (
    SELECT scheme, code, class_name FROM {CODES_SQL} JOIN class_rules ON starts_with(code, code_prefix)
    QUALIFY row_number() OVER (PARTITION BY scheme, code ORDER BY priority, rule_id) = 1
), days AS (
    SELECT row_no, scheme, class_name, working, sex, age,
        CASE WHEN count(minutes) = count(*) THEN sum(minutes) / 60 END AS hours
    FROM {unpivot_activities_sql(f"(SELECT row_number() OVER () AS row_no, {LABELS_SQL}, * FROM diaries WHERE telfs <= 4)")}
    JOIN assigned USING (code) GROUP BY ALL
)
SELECT scheme, class_name, working, sex, age, count(hours) AS diary_rows, avg(hours) AS mean_hours
FROM days GROUP BY ALL
"""

HOURS_PERCENTILES_SQL = f"""
SELECT working, sex, age, activity_class, count(*) AS diary_rows, quantile_cont(minutes / 60, 0.1) AS p10,
    quantile_cont(minutes / 60, 0.25) AS p25, quantile_cont(minutes / 60, 0.5) AS p50,
    quantile_cont(minutes / 60, 0.75) AS p75, quantile_cont(minutes / 60, 0.9) AS p90
FROM {unpivot_classes_sql(ROW_SUMMARY_SQL)} WHERE minutes IS NOT NULL GROUP BY ALL
"""

TIME_USE_BY_EARNINGS_SQL = f"""
SELECT decile, count(*) AS respondents, min(trernwa) AS min_earnings, max(trernwa) AS max_earnings, {MEAN_HOURS_SQL}
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY trernwa) - 1) // count(*) OVER ())::INT AS decile
    FROM {RESPONDENT_SUMMARY_SQL} WHERE working = 'working' AND trernwa > 0
)
GROUP BY decile
"""
