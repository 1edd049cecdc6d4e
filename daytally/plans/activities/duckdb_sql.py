"""DuckDB reference queries for the activity jobs."""

from daytally.plans.duckdb_sql import (
    CODES_SQL,
    LABELS_SQL,
    RESPONDENTS_SQL,
    unpivot_activities_sql,
    class_sql,
)

_RESPONDENT_COUNT_SQL = "(SELECT count(DISTINCT tucaseid) FROM diaries)"
_PERFORMED_ACTIVITIES_CTE = f"done AS (SELECT DISTINCT tucaseid, code, minutes FROM {unpivot_activities_sql('diaries')} WHERE minutes > 0)"

ACTIVITY_LONG_FORM_SQL = f"""
SELECT tucaseid, code AS activity_code, {class_sql("code")} AS activity_class, minutes AS activity_minutes
FROM {unpivot_activities_sql("diaries")} WHERE minutes IS DISTINCT FROM 0
"""

CLASS_MINUTES_SQL = f"""
SELECT *, total_minutes / nullif(sum(total_minutes) OVER (), 0) AS share FROM (
    SELECT {class_sql("code")} AS activity_class, count(*)::INT AS column_count,
        count(*) FILTER (most > 0)::INT AS used_columns, coalesce(sum(nulls), 0)::BIGINT AS null_cells,
        coalesce(sum(total), 0)::BIGINT AS total_minutes
    FROM {CODES_SQL} LEFT JOIN (
        SELECT code, max(minutes) AS most, count(*) - count(minutes) AS nulls, sum(minutes) AS total
        FROM {unpivot_activities_sql("diaries")} GROUP BY code
    ) USING (code)
    GROUP BY ALL
)
"""

ACTIVITY_PARTICIPATION_SQL = f"""
WITH {_PERFORMED_ACTIVITIES_CTE}, tiers AS (SELECT code, unnest([1, 2, 3]) AS tier FROM {CODES_SQL}), totals AS (
    SELECT left(code, 2 * tier + 1) AS activity_code, tier, count(DISTINCT tucaseid) AS participants,
        coalesce(sum(minutes), 0) AS total
    FROM tiers LEFT JOIN done USING (code) GROUP BY ALL
)
SELECT activity_code, tier, activity_label, participants, total / nullif({_RESPONDENT_COUNT_SQL}, 0) AS mean_minutes,
    total / nullif(participants, 0) AS participant_minutes
FROM totals LEFT JOIN activity_codes USING (activity_code)
"""

TOP_ACTIVITIES_PER_GROUP_SQL = f"""
SELECT working, sex, age,
    row_number() OVER (PARTITION BY working, sex, age ORDER BY total_minutes DESC, activity_code)::INT AS rank_no,
    activity_code, activity_label, total_minutes,
    total_minutes / sum(total_minutes) OVER (PARTITION BY working, sex, age) AS share
FROM (
    SELECT {LABELS_SQL}, code AS activity_code, sum(minutes)::BIGINT AS total_minutes
    FROM {unpivot_activities_sql("diaries")} WHERE telfs <= 4 AND minutes > 0 GROUP BY ALL
) LEFT JOIN activity_codes USING (activity_code)
QUALIFY rank_no <= 10
"""

SEX_GAP_BY_ACTIVITY_SQL = f"""
SELECT code AS activity_code, count(man) AS male_count, count(woman) AS female_count, avg(man) AS male_minutes,
    avg(woman) AS female_minutes,
    (avg(man) - avg(woman)) / nullif(sqrt(var_samp(man) / count(man) + var_samp(woman) / count(woman)), 0) AS t_value
FROM {CODES_SQL} LEFT JOIN (
    SELECT code, CASE WHEN tesex = 1 THEN minutes END AS man, CASE WHEN tesex = 1 THEN NULL ELSE minutes END AS woman
    FROM {unpivot_activities_sql(RESPONDENTS_SQL)} WHERE telfs <= 4
) USING (code)
GROUP BY code
"""

ACTIVITY_CORRELATIONS_SQL = f"""
WITH {_PERFORMED_ACTIVITIES_CTE}, varying AS (
    SELECT code, sum(minutes) AS total,
        {_RESPONDENT_COUNT_SQL} * sum(minutes::HUGEINT * minutes) - sum(minutes) * sum(minutes) AS scatter
    FROM done GROUP BY code
), shared AS (
    SELECT a.code AS first_code, b.code AS second_code, count(*) AS days,
        sum(a.minutes::HUGEINT * b.minutes) AS products
    FROM done a JOIN done b ON a.tucaseid = b.tucaseid AND a.code < b.code GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN abs(correlation) <= 1e-9 THEN 0 ELSE correlation END AS correlation) FROM (
    SELECT a.code AS code_a, b.code AS code_b, coalesce(days, 0) AS both_days,
        ({_RESPONDENT_COUNT_SQL} * coalesce(products, 0) - a.total * b.total) / sqrt(a.scatter) / sqrt(b.scatter) AS correlation
    FROM varying a JOIN varying b ON a.code < b.code
    LEFT JOIN shared ON first_code = a.code AND second_code = b.code
    WHERE a.scatter > 0 AND b.scatter > 0
)
"""

FREQUENT_ACTIVITY_SETS_SQL = f"""
WITH RECURSIVE {_PERFORMED_ACTIVITIES_CTE}, members AS (
    (
        SELECT tucaseid, code AS activity_set, code AS last_code, 1 AS set_size FROM done
        QUALIFY 20 * count(*) OVER (PARTITION BY code) >= {_RESPONDENT_COUNT_SQL}
    )
    UNION ALL
    (
        SELECT tucaseid, activity_set || ',' || code, code, set_size + 1 FROM members JOIN done USING (tucaseid)
        WHERE code > last_code QUALIFY 20 * count(*) OVER (PARTITION BY activity_set, code) >= {_RESPONDENT_COUNT_SQL}
    )
)
SELECT activity_set, set_size, count(*) AS respondents, count(*) / {_RESPONDENT_COUNT_SQL} AS support
FROM members GROUP BY activity_set, set_size
"""
