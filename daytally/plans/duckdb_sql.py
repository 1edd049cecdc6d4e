"""Shared subqueries for the jobs' DuckDB reference queries.

The queries run against views named after the input tables. They reimplement every rule as simply as possible, without
the library's constants, so that a bug in a job is not repeated in the query that validates it.
"""

WORKING_SQL = "CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END"
SEX_SQL = "CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END"
AGE_SQL = "CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END"
LABELS_SQL = f"{WORKING_SQL} AS working, {SEX_SQL} AS sex, {AGE_SQL} AS age"
CLASS_NAMES = ("primary_needs", "work", "other")


def class_sql(code: str) -> str:
    return f"""CASE WHEN regexp_matches({code}, '^(t01|t03|t11|t1801|t1803)') THEN 'primary_needs'
        WHEN regexp_matches({code}, '^(t05|t1805)') THEN 'work'
        WHEN regexp_matches({code}, '^(t02|t04|t06|t07|t08|t09|t10|t12|t13|t14|t15|t16|t18)') THEN 'other'
        ELSE 'unclassified' END"""


def render_per_class(template: str) -> str:
    """Render `template` for each activity class as a comma-separated list, replacing `{c}` with the class name."""
    return ", ".join(template.replace("{c}", name) for name in CLASS_NAMES)


def unpivot_activities_sql(relation: str) -> str:
    """Build SQL that unpivots a wide `relation` into `code` and `minutes` rows, including nulls and zeros."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (minutes FOR code IN (COLUMNS('^t[0-9]{{6}}$'))))"


def unpivot_classes_sql(summary: str) -> str:
    """Build SQL that unpivots `summary` into `activity_class` and `minutes` rows, including nulls."""
    columns = render_per_class("{c}_min AS '{c}'")
    return f"(FROM {summary} UNPIVOT INCLUDE NULLS (minutes FOR activity_class IN ({columns})))"


CLASS_MINUTES_SQL = render_per_class(
    f"list_reduce([*COLUMNS(lambda name: {class_sql('name')} = '{{c}}')]::BIGINT[], lambda a, b: a + b) AS {{c}}_min"
)
HOURS_SQL = render_per_class("{c}_min / 60 AS {c}")
MEAN_HOURS_SQL = render_per_class("avg({c}_min) / 60 AS {c}")
ROUNDED_HOURS_SQL = render_per_class(
    "sign(sum({c}_min)) * floor((abs(sum({c}_min)) + 3 * count({c}_min)) / (6 * count({c}_min))) / 10 AS {c}"
)


def summary_sql(relation: str) -> str:
    """Build SQL that filters `relation` to the labor force, replacing activity columns with labels and class minutes."""
    non_activity_cols = "COLUMNS(lambda name: NOT regexp_full_match(name, 't[0-9]{6}'))"
    return f"(SELECT {non_activity_cols}, {LABELS_SQL}, {CLASS_MINUTES_SQL} FROM {relation} WHERE telfs <= 4)"


def fields_sql(lines: str) -> str:
    """Build SQL that splits `lines` into one row per field: 1-based `place`, trimmed `field` and parsed `number`."""
    return rf"""(
        SELECT *, CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
        FROM (
            SELECT line_id, file_name, line_no, received_at, trim(unnest(parts), ' ') AS field,
                generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(raw_line, ',') AS parts FROM {lines})
        )
    )"""


RESPONDENTS_SQL = "(SELECT DISTINCT * FROM diaries)"
EPISODES_SQL = "(SELECT DISTINCT * FROM episodes)"
ROW_SUMMARY_SQL = summary_sql("diaries")
RESPONDENT_SUMMARY_SQL = f"(SELECT DISTINCT * FROM {ROW_SUMMARY_SQL})"
LAYOUT_SQL = "(SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE diaries))"
CODES_SQL = f"(SELECT column_name AS code FROM {LAYOUT_SQL} WHERE regexp_full_match(column_name, 't[0-9]{{6}}'))"


def line_summary_sql(lines: str, column_mapping: str) -> str:
    """Build SQL that summarizes CSV `lines`. `column_mapping` maps each `line_id` and `place` to a `column_name`."""
    class_sums = render_per_class(
        "CASE WHEN bool_and(number IS NOT NULL) FILTER (kind = '{c}') THEN sum(number) FILTER (kind = '{c}') END"
        " AS {c}_min"
    )
    return f"""(
        SELECT *, {LABELS_SQL} FROM (
            SELECT line_id, nullif(max(field) FILTER (place = 1), '') AS tucaseid,
                max(number) FILTER (column_name = 'telfs') AS telfs,
                max(number) FILTER (column_name = 'tesex') AS tesex,
                max(number) FILTER (column_name = 'teage') AS teage, {class_sums}
            FROM (SELECT *, {class_sql("column_name")} AS kind FROM {column_mapping})
            LEFT JOIN {fields_sql(lines)} USING (line_id, place)
            GROUP BY line_id
        ) WHERE telfs <= 4
    )"""


DELIVERED_SUMMARY_SQL = line_summary_sql(
    "diary_lines",
    f"(SELECT line_id, unnest((SELECT list(layout) FROM {LAYOUT_SQL} layout), recursive := true) FROM diary_lines)",
)

# Union the diaries and revisions into a change history for each respondent.
ENTRIES_SQL = f"""(
    SELECT DISTINCT tucaseid, revision_id, revised_at, received_at,
        coalesce(withdrawn IS NOT TRUE AND telfs <= 4, false) AS counted, {LABELS_SQL}, {CLASS_MINUTES_SQL}
    FROM (FROM diary_revisions UNION ALL BY NAME FROM diaries)
)"""
REVISED_SUMMARY_SQL = f"""(
    FROM {ENTRIES_SQL}
    QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
        AND counted
)"""
