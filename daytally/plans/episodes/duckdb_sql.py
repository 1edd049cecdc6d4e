"""DuckDB reference queries that define the expected output of the episode jobs."""

from daytally.plans.duckdb_sql import (
    CODES_SQL,
    EPISODES_SQL,
    LABELS_SQL,
    RESPONDENTS_SQL,
    unpivot_activities_sql,
    class_sql,
    render_per_class,
)

_TIMED_EPISODES = f"""(
    SELECT *, date_diff('minute', TIMESTAMP '0001-01-01', started_at) AS begins, begins + duration_min AS ends,
        {class_sql("activity_code")} AS activity_class
    FROM {EPISODES_SQL} WHERE started_at IS NOT NULL AND duration_min BETWEEN 1 AND 1440
)"""
_TIME_ORDER_WINDOW = "PARTITION BY tucaseid ORDER BY started_at, episode_id"
_COVERED_UNTIL = f"max(ends) OVER ({_TIME_ORDER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_LABOR_FORCE = f"""(
    SELECT DISTINCT tucaseid, {LABELS_SQL}, trchildnum > 0 AS has_children,
        CASE WHEN tudiaryday IN (1, 7) THEN 'weekend' ELSE 'weekday' END AS day
    FROM diaries WHERE telfs <= 4
)"""


def _spells_sql(condition: str) -> str:
    return f"""
        SELECT tucaseid, spell_no, min(started_at) AS spell_start, max(ends) - min(begins) AS spell_minutes,
            count(*) AS episode_count
        FROM (
            SELECT *, sum(CASE WHEN begins <= covered THEN 0 ELSE 1 END) OVER ({_TIME_ORDER_WINDOW})::INT AS spell_no
            FROM (SELECT *, {_COVERED_UNTIL} AS covered FROM {_TIMED_EPISODES} WHERE {condition})
        )
        GROUP BY tucaseid, spell_no
    """


EPISODES_TO_DIARIES_SQL = f"""
SELECT tucaseid, count(code) AS placed_episodes, count(*) - count(code) AS unplaced_episodes,
    count(DISTINCT code)::INT AS used_columns,
    {render_per_class("coalesce(sum(duration_min) FILTER (activity_class = '{c}'), 0) / 60 AS {c}")}
FROM {EPISODES_SQL} LEFT JOIN (SELECT code, {class_sql("code")} AS activity_class FROM {CODES_SQL})
    ON code = CASE WHEN duration_min BETWEEN 1 AND 1440 THEN activity_code END
GROUP BY tucaseid
"""

EPISODE_RECONCILIATION_SQL = f"""
SELECT tucaseid, code AS activity_code, minutes AS diary_minutes, coalesce(told, 0)::BIGINT AS episode_minutes
FROM {unpivot_activities_sql(RESPONDENTS_SQL)}
LEFT JOIN (SELECT tucaseid, activity_code AS code, sum(duration_min) AS told FROM {EPISODES_SQL} GROUP BY ALL)
    USING (tucaseid, code)
WHERE tucaseid IN (SELECT tucaseid FROM episodes) AND minutes IS DISTINCT FROM coalesce(told, 0)
"""

EPISODE_GAPS_OVERLAPS_SQL = f"""
SELECT episode_id, tucaseid, CASE WHEN begins > covered THEN 'gap' ELSE 'overlap' END AS fault,
    CASE WHEN begins > covered THEN begins - covered ELSE least(ends, covered) - begins END AS fault_minutes
FROM (SELECT *, {_COVERED_UNTIL} AS covered FROM {_TIMED_EPISODES}) WHERE begins <> covered
"""

WORK_SPELLS_SQL = _spells_sql("activity_class = 'work'")

ACTIVITY_TRANSITIONS_SQL = f"""
SELECT from_code, to_code, count(*) AS transitions, count(DISTINCT tucaseid) AS respondents,
    count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS share
FROM (
    SELECT tucaseid, activity_code AS from_code, lead(activity_code) OVER ({_TIME_ORDER_WINDOW}) AS to_code
    FROM {EPISODES_SQL} WHERE started_at IS NOT NULL
)
WHERE regexp_full_match(from_code, 't[0-9]{{6}}') AND regexp_full_match(to_code, 't[0-9]{{6}}')
GROUP BY from_code, to_code
"""

TIME_OF_DAY_PROFILE_SQL = f"""
SELECT working, quarter_no, activity_class, count(*) AS total_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY working, quarter_no) AS share
FROM (
    SELECT working, activity_class, (unnest(range(begins, ends)) % 1440 // 15)::INT AS quarter_no
    FROM {_TIMED_EPISODES} JOIN {_LABOR_FORCE} USING (tucaseid)
)
GROUP BY working, quarter_no, activity_class
"""

TIME_WITH_COMPANIONS_SQL = f"""
WITH asked AS (
    SELECT tucaseid, age, duration_min,
        list_distinct([lower(trim(name, ' ')) FOR name IN companions IF trim(name, ' ') <> '']) AS names
    FROM {EPISODES_SQL} JOIN {_LABOR_FORCE} USING (tucaseid)
    WHERE duration_min BETWEEN 1 AND 1440 AND companions IS NOT NULL
)
SELECT age, companion, count(DISTINCT tucaseid) AS respondents, sum(duration_min)::BIGINT AS total_minutes,
    total_minutes / 60 / everyone AS mean_hours
FROM (SELECT *, unnest(CASE WHEN len(names) = 0 THEN ['alone'] ELSE names END) AS companion FROM asked)
JOIN (SELECT age, count(DISTINCT tucaseid) AS everyone FROM asked GROUP BY age) USING (age)
GROUP BY age, companion, everyone
"""

EPISODE_LENGTH_OUTLIERS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY activity_code ORDER BY duration_min) AS rank_no,
        count(*) OVER (PARTITION BY activity_code) AS n,
        rank() OVER (PARTITION BY activity_code ORDER BY duration_min DESC) - 1 AS longer_episodes
    FROM {EPISODES_SQL} WHERE activity_code IS NOT NULL AND duration_min > 0
)
SELECT episode_id, tucaseid, activity_code, duration_min, limit_min, longer_episodes
FROM placed JOIN (SELECT activity_code, duration_min AS limit_min FROM placed WHERE rank_no = (99 * n + 99) // 100)
    USING (activity_code)
WHERE duration_min > limit_min
"""

RETIRED_CODE_RESOLUTION_SQL = f"""
WITH RECURSIVE walk AS (
    SELECT DISTINCT activity_code AS origin, activity_code AS code, []::VARCHAR[] AS seen
    FROM episodes WHERE activity_code IS NOT NULL
    UNION ALL
    SELECT origin, replaced_by, list_append(seen, code) FROM walk JOIN activity_codes ON activity_code = code
    WHERE replaced_by IS NOT NULL AND NOT list_contains(seen, code)
), ends AS (
    SELECT origin, code, len(seen)::INT AS steps,
        CASE WHEN activity_code IS NULL THEN 'unknown' WHEN replaced_by IS NULL THEN 'resolved' ELSE 'loop' END
            AS outcome
    FROM walk LEFT JOIN activity_codes ON activity_code = code
    WHERE replaced_by IS NULL OR list_contains(seen, code)
)
SELECT episode_id, activity_code, outcome, CASE WHEN outcome = 'resolved' THEN code END AS current_code,
    CASE WHEN outcome = 'resolved' THEN steps END AS hops
FROM {EPISODES_SQL} JOIN ends ON origin = activity_code WHERE outcome <> 'resolved' OR steps > 0
"""

SLEEP_SCHEDULE_SQL = f"""
WITH asleep AS (
    SELECT DISTINCT tucaseid, (unnest(range(begins, ends)) - 240) % 1440 AS minute
    FROM {_TIMED_EPISODES} WHERE activity_code LIKE 't010101%'
), breaks AS (
    SELECT tucaseid, minute + 1 AS up,
        coalesce(lead(minute) OVER in_order, min(minute) OVER in_order + 1440) % 1440 AS down
    FROM asleep WINDOW in_order AS (PARTITION BY tucaseid ORDER BY minute) QUALIFY (down - up + 1440) % 1440 > 60
), main AS (
    SELECT tucaseid, bed.down AS bedtime, min((rise.up - bed.down + 1440) % 1440) AS length
    FROM breaks bed JOIN breaks rise USING (tucaseid) GROUP BY tucaseid, bed.down
    QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY length DESC, bedtime) = 1
), directions AS (
    SELECT working, age, day, kind, count(*) AS people, count(*) - count(angle) AS sleepless,
        if(abs(avg(sin(angle))) < 1e-9, 0, avg(sin(angle))) AS y,
        if(abs(avg(cos(angle))) < 1e-9, 0, avg(cos(angle))) AS x,
        CASE WHEN x <> 0 OR y <> 0 THEN (degrees(atan2(y, x)) / 15 + 24) % 24 END AS clock
    FROM (
        SELECT *, unnest(['waking', 'bedtime']) AS kind, radians(unnest([bedtime + length, bedtime]) / 4 + 60) AS angle
        FROM {_LABOR_FORCE} SEMI JOIN episodes USING (tucaseid) LEFT JOIN main USING (tucaseid)
    )
    GROUP BY working, age, day, kind
)
SELECT working, age, day, people AS respondents, sleepless AS without_main_sleep,
    max(clock) FILTER (kind = 'waking') AS waking_hour, max(clock) FILTER (kind = 'bedtime') AS bedtime_hour
FROM directions GROUP BY ALL
"""

EDITED_DAY_TIMELINES_SQL = f"""
WITH minutes AS (
    SELECT tucaseid, (min(begins) - 240) // 1440 * 1440 + 240 + unnest(range(1440)) AS minute
    FROM {_TIMED_EPISODES} GROUP BY tucaseid
), claimed AS (
    SELECT tucaseid, minute, last(episode_id ORDER BY begins, episode_id) AS claimant
    FROM minutes LEFT JOIN (SELECT tucaseid, episode_id, begins, unnest(range(begins, ends)) AS minute FROM {_TIMED_EPISODES})
        USING (tucaseid, minute)
    GROUP BY tucaseid, minute
), closed AS (
    SELECT tucaseid, minute,
        coalesce(claimant, CASE WHEN count(*) OVER gap <= 16 THEN max(claimant) OVER gap END) AS episode_id
    FROM (SELECT *, count(claimant) OVER (PARTITION BY tucaseid ORDER BY minute) AS claimed_so_far FROM claimed)
    WINDOW gap AS (PARTITION BY tucaseid, claimed_so_far)
), runs AS (
    SELECT tucaseid, episode_id, min(minute) AS first_minute, count(*)::INT AS segment_minutes
    FROM (SELECT *, minute - row_number() OVER (PARTITION BY tucaseid, episode_id ORDER BY minute) AS run FROM closed)
    GROUP BY tucaseid, episode_id, run
)
SELECT tucaseid, row_number() OVER (PARTITION BY tucaseid ORDER BY first_minute)::INT AS segment_no,
    TIMESTAMP '0001-01-01' + to_minutes(first_minute) AS segment_start, segment_minutes, episode_id, activity_code
FROM runs LEFT JOIN (SELECT DISTINCT episode_id, activity_code FROM episodes) USING (episode_id)
"""

LEISURE_FRAGMENTATION_SQL = f"""
SELECT working, sex, has_children, count(DISTINCT tucaseid) AS respondents, count(*) / respondents AS spells_per_day,
    avg(spell_minutes) AS spell_minutes, avg(spell_minutes) FILTER (length_rank = 1) AS longest_spell_minutes
FROM (
    SELECT *, row_number() OVER (PARTITION BY tucaseid ORDER BY spell_minutes DESC) AS length_rank
    FROM ({_spells_sql("activity_class = 'other'")})
)
JOIN {_LABOR_FORCE} USING (tucaseid) GROUP BY working, sex, has_children
"""

WORK_BY_PLACE_SQL = f"""
SELECT *, total_minutes / sum(total_minutes) OVER (PARTITION BY diary_year) AS share FROM (
    SELECT year(started_at)::INT AS diary_year,
        CASE lower(trim(coalesce(place, ''), ' ')) WHEN 'home' THEN 'home' WHEN 'workplace' THEN 'workplace'
            WHEN '' THEN 'unknown' ELSE 'elsewhere' END AS place,
        count(DISTINCT tucaseid) AS respondents, sum(duration_min)::BIGINT AS total_minutes
    FROM {_TIMED_EPISODES} WHERE activity_code LIKE 't05%' GROUP BY 1, 2
)
"""
