"""DuckDB reference queries for the disclosure jobs."""

WITHDRAWAL_ERASURE_SQL = """
WITH gone AS (
    SELECT tucaseid FROM diary_revisions GROUP BY tucaseid HAVING last(withdrawn ORDER BY revised_at, revision_id)
)
""" + "UNION ALL".join(
    f"""
SELECT '{name}' AS table_name, count(*) FILTER (erased) AS erased_rows,
    count(DISTINCT tucaseid) FILTER (erased) AS erased_respondents, count(*) FILTER (NOT erased) AS kept_rows,
    count(DISTINCT tucaseid) FILTER (NOT erased) AS kept_respondents
FROM (SELECT tucaseid, tucaseid IN (FROM gone) AS erased FROM {name})
""" for name in ("diaries", "episodes", "replicate_factors", "diary_revisions")
)
