"""DuckDB SQL reference queries for the revision jobs."""

from daytally.plans.duckdb_sql import (
    ENTRIES_SQL,
    HOURS_SQL,
    MEAN_HOURS_SQL,
    REVISED_SUMMARY_SQL,
)

REVISED_RESPONDENTS_SQL = f"SELECT tucaseid, working, sex, age, {HOURS_SQL}, revision_id FROM {REVISED_SUMMARY_SQL}"

REPORT_EDITIONS_SQL = f"""
SELECT edition_year, working, sex, age, count(*) AS respondents, {MEAN_HOURS_SQL} FROM (
    FROM (SELECT DISTINCT year(received_at)::INT AS edition_year FROM diary_revisions)
    JOIN {ENTRIES_SQL} ON coalesce(year(received_at) <= edition_year, true)
    QUALIFY row_number() OVER (
        PARTITION BY edition_year, tucaseid ORDER BY revised_at DESC NULLS LAST, revision_id DESC
    ) = 1
)
WHERE counted GROUP BY ALL
"""

SUMMARY_HISTORY_SQL = f"""
WITH timeline AS (
    SELECT *, CASE WHEN counted THEN (working, sex, age, primary_needs_min, work_min, other_min) END AS state
    FROM {ENTRIES_SQL} QUALIFY row_number() OVER (PARTITION BY tucaseid, revised_at ORDER BY revision_id DESC) = 1
), changes AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY tucaseid ORDER BY revised_at NULLS FIRST) AS valid_to FROM (
        FROM timeline
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tucaseid ORDER BY revised_at NULLS FIRST)
    )
)
SELECT tucaseid, row_number() OVER (PARTITION BY tucaseid ORDER BY revised_at NULLS FIRST)::INT AS version_no,
    revised_at AS valid_from, valid_to, working, sex, age, {HOURS_SQL}
FROM changes WHERE counted
"""
