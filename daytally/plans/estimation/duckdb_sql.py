"""DuckDB SQL reference queries for the estimation jobs that have exact results."""

from daytally.plans.duckdb_sql import (
    AGE_SQL,
    RESPONDENT_SUMMARY_SQL,
    SEX_SQL,
    unpivot_classes_sql,
    render_per_class,
)

WEIGHTED_REPORT_SQL = f"""
SELECT working, sex, age, count(*) AS respondents, sum(tufnwgtp) AS weight_total,
    sum(tufnwgtp) ** 2 / sum(tufnwgtp ** 2) AS effective_size,
    {render_per_class("sum(tufnwgtp * {c}_min) / sum(tufnwgtp) FILTER ({c}_min IS NOT NULL) / 60 AS {c}")}
FROM {RESPONDENT_SUMMARY_SQL} WHERE tufnwgtp > 0 GROUP BY working, sex, age
"""

REPLICATE_STANDARD_ERRORS_SQL = f"""
SELECT working, sex, age, activity_class, respondents, min(mean) AS mean_hours,
    CASE WHEN respondents > 1 THEN sqrt(4 / 32 * sum((replicate_mean - mean) ** 2)) END AS standard_error
FROM (
    SELECT working, sex, age, activity_class, replicate, count(*) AS respondents,
        sum(tufnwgtp * minutes) / sum(tufnwgtp) / 60 AS mean,
        sum(tufnwgtp * factor * minutes) / sum(tufnwgtp * factor) / 60 AS replicate_mean
    FROM {unpivot_classes_sql(RESPONDENT_SUMMARY_SQL)} JOIN (
        SELECT tucaseid, unnest(factors) AS factor, generate_subscripts(factors, 1) AS replicate FROM replicate_factors
        WHERE len(factors) = 32 AND list_count(factors) = 32 AND list_min(factors) > 0
    ) USING (tucaseid)
    WHERE tufnwgtp > 0 AND minutes IS NOT NULL GROUP BY ALL
)
GROUP BY working, sex, age, activity_class, respondents
"""

MATCHED_LEISURE_GAP_SQL = f"""
WITH known AS (
    FROM {RESPONDENT_SUMMARY_SQL} WHERE other_min + tesex + teage + peeduca + tudiaryday IS NOT NULL
)
SELECT tucaseid, other_min / 60 AS leisure_hours, count(matched_min) AS match_count,
    avg(matched_min) / 60 AS matched_hours,
    CASE WHEN abs(leisure_hours - matched_hours) <= 1e-9 THEN 0 ELSE leisure_hours - matched_hours END AS gap_hours
FROM known LEFT JOIN (
    SELECT tesex, teage, peeduca, tudiaryday, other_min AS matched_min FROM known WHERE working = 'working'
) USING (tesex, teage, peeduca, tudiaryday)
WHERE working = 'not working' GROUP BY tucaseid, other_min
"""

RAKED_WEIGHTS_SQL = f"""
WITH RECURSIVE raking AS (
    SELECT DISTINCT tucaseid, tuyear, tufnwgtp AS weight, 0 AS step,
        [{SEX_SQL}, {AGE_SQL}, CASE WHEN tudiaryday IN (1, 7) THEN 'weekend' ELSE 'weekday' END] AS categories
    FROM diaries WHERE tufnwgtp > 0 AND tuyear IS NOT NULL
    UNION ALL
    SELECT tucaseid, raking.tuyear,
        weight * coalesce(person_days / sum(weight) OVER (PARTITION BY raking.tuyear, categories[step % 3 + 1]), 1),
        step + 1, categories
    FROM raking LEFT JOIN population_totals totals ON totals.tuyear = raking.tuyear
        AND margin = ['sex', 'age', 'day'][step % 3 + 1] AND category = categories[step % 3 + 1]
    WHERE step < 60
)
SELECT tucaseid, tuyear, weight AS raked_weight FROM raking WHERE step = 60
"""

UNPAID_WORK_VALUE_SQL = """
WITH people AS (
    SELECT DISTINCT tucaseid, tuyear, if(tesex = 1, 'male', 'female') AS sex, peeduca,
        tufnwgtp * list_sum([greatest(cell, 0) FOR cell IN [*COLUMNS('^(t02|t03|t04|t07|t15)')]]) / 60 AS hours,
        CASE WHEN telfs IN (1, 2) AND trernwa > 0 AND tehruslt > 0 THEN trernwa / 100 / tehruslt END AS wage
    FROM diaries WHERE tufnwgtp > 0 AND tuyear IS NOT NULL
), priced AS (
    SELECT *, median(wage) OVER (PARTITION BY tuyear) AS common_wage,
        CASE WHEN peeduca IS NOT NULL AND count(wage) OVER peers >= 10 THEN median(wage) OVER peers END AS peer_wage
    FROM people WINDOW peers AS (PARTITION BY tuyear, sex, peeduca)
)
SELECT tuyear, sex, count(*) AS respondents, count(wage) AS earners, sum(hours) AS total_hours,
    sum(hours * coalesce(wage, peer_wage, common_wage)) AS own_wage_value, sum(hours * common_wage) AS common_wage_value
FROM priced GROUP BY ALL
"""
