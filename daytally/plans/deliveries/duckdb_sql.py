"""DuckDB reference queries for the delivery jobs."""

from daytally.plans.duckdb_sql import (
    DELIVERED_SUMMARY_SQL,
    LAYOUT_SQL,
    ROUNDED_HOURS_SQL,
    class_sql,
    fields_sql,
    line_summary_sql,
    unpivot_classes_sql,
)

_WIDTH = f"(SELECT count(*) FROM {LAYOUT_SQL})"
_FIELDS_CTE = f"""fields AS (
    SELECT *, regexp_full_match(column_name, 't[0-9]{{6}}') AS is_activity
    FROM {fields_sql("diary_lines")} LEFT JOIN {LAYOUT_SQL} USING (place)
)"""
_VALID_LINES_CTE = f"""valid AS (
    SELECT line_id, file_name, received_at, max(field) FILTER (place = 1) AS tucaseid,
        max(number) FILTER (column_name = 'tuyear') AS tuyear, coalesce(sum(number) FILTER (is_activity), 0) AS minutes,
        list(number ORDER BY place) FILTER (place > 1) AS record
    FROM fields GROUP BY line_id, file_name, received_at
    HAVING count(*) = {_WIDTH} AND regexp_full_match(tucaseid, '[0-9]{{1,18}}')
        AND bool_and(field = '' OR number IS NOT NULL)
)"""
_HEADERS_CTE = f"""headers AS (
    SELECT file_name, place, field AS column_name, {class_sql("field")} AS activity_class
    FROM {fields_sql("(FROM partner_lines WHERE line_no = 1 AND trim(raw_line, ' ') <> '')")}
)"""

CSV_TYPED_ROWS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT line_id, nullif(max(field) FILTER (place = 1), '') AS tucaseid,
    max(number) FILTER (column_name = 'telfs') AS telfs, max(number) FILTER (column_name = 'tesex') AS tesex,
    max(number) FILTER (column_name = 'teage') AS teage, max(number) FILTER (column_name = 'tufnwgtp') AS tufnwgtp,
    ({_WIDTH} - 1 - count(number) FILTER (place > 1 AND column_name IS NOT NULL))::INT AS null_fields,
    coalesce(sum(number) FILTER (is_activity), 0) AS total_minutes
FROM fields GROUP BY line_id
HAVING tucaseid IS DISTINCT FROM 'tucaseid' AND (count(*) > 1 OR tucaseid IS NOT NULL)
"""

CSV_INFERRED_SCHEMA_SQL = f"""
WITH {_HEADERS_CTE}, filled AS (
    SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS is_integer
    FROM {fields_sql("partner_lines")} WHERE line_no <> 1 AND field <> ''
)
SELECT file_name, place::INT AS column_no, column_name,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN bool_and(is_integer AND try_cast(field AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(is_integer AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN count(number) = count(field) THEN 'double' ELSE 'string' END AS inferred_type,
    count(field) AS value_count
FROM headers LEFT JOIN filled USING (file_name, place) GROUP BY file_name, place, column_name
"""

HEADER_CLASSIFICATION_SQL = f"""
WITH {_HEADERS_CTE}
SELECT file_name, count(*) FILTER (activity_class = 'primary_needs')::INT AS primary_columns,
    count(*) FILTER (activity_class = 'work')::INT AS work_columns,
    count(*) FILTER (activity_class = 'other')::INT AS other_columns,
    count(*) FILTER (activity_class = 'unclassified')::INT AS unclassified_columns,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (activity_class = 'unclassified'), '')
        AS unclassified_names,
    least(primary_columns, work_columns, other_columns) > 0 AND count(*) FILTER (column_name = 'telfs') = 1
        AND count(*) FILTER (column_name = 'tesex') = 1 AND count(*) FILTER (column_name = 'teage') = 1 AS usable
FROM (SELECT DISTINCT file_name FROM partner_lines) LEFT JOIN headers USING (file_name) GROUP BY file_name
"""

SKIPPED_PARTNER_FILES_SQL = f"""
WITH {_HEADERS_CTE}, files AS (
    SELECT file_name, count(place) AS names, histogram(column_name) AS uses, list(activity_class) AS classes
    FROM (SELECT DISTINCT file_name FROM partner_lines) LEFT JOIN headers USING (file_name) GROUP BY file_name
)
SELECT file_name, CASE WHEN names = 0 THEN 'no header'
    WHEN uses['telfs'] IS NULL THEN 'no telfs column' WHEN uses['telfs'] > 1 THEN 'repeated telfs'
    WHEN uses['tesex'] IS NULL THEN 'no tesex column' WHEN uses['tesex'] > 1 THEN 'repeated tesex'
    WHEN uses['teage'] IS NULL THEN 'no teage column' WHEN uses['teage'] > 1 THEN 'repeated teage'
    WHEN NOT list_contains(classes, 'primary_needs') THEN 'no primary_needs column'
    WHEN NOT list_contains(classes, 'work') THEN 'no work column'
    WHEN NOT list_contains(classes, 'other') THEN 'no other column' END AS reason
FROM files WHERE reason IS NOT NULL
"""

_PARTNER_COLUMNS = f"""(
    SELECT line_id, place, column_name FROM partner_lines JOIN headers USING (file_name)
    WHERE line_no <> 1 AND file_name IN (SELECT file_name FROM ({HEADER_CLASSIFICATION_SQL}) WHERE usable)
)"""

MIXED_LAYOUT_REPORT_SQL = f"""
WITH {_HEADERS_CTE}
SELECT working, sex, age, {ROUNDED_HOURS_SQL} FROM {line_summary_sql("partner_lines", _PARTNER_COLUMNS)} GROUP BY ALL
"""

CSV_LINE_QUARANTINE_SQL = f"""
WITH {_FIELDS_CTE}, facts AS (
    SELECT line_id, count(*) AS width, max(field) FILTER (place = 1) AS id,
        arg_min(column_name, place) FILTER (place > 1 AND field <> '' AND number IS NULL) AS not_numeric,
        arg_min(column_name, place) FILTER (is_activity AND number NOT BETWEEN 0 AND 1440) AS out_of_range
    FROM fields GROUP BY line_id
)
SELECT line_id, file_name, line_no,
    CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'blank' WHEN width <> full_width THEN 'field_count'
        WHEN NOT regexp_full_match(id, '[0-9]{{1,18}}') THEN 'bad_id' WHEN not_numeric IS NOT NULL THEN 'not_numeric'
        WHEN out_of_range IS NOT NULL THEN 'minutes_range' END AS reason,
    (CASE WHEN reason = 'blank' THEN 0 ELSE width END)::INT AS field_count,
    CASE reason WHEN 'not_numeric' THEN not_numeric WHEN 'minutes_range' THEN out_of_range END AS bad_column
FROM (SELECT *, {_WIDTH} AS full_width FROM diary_lines) LEFT JOIN facts USING (line_id)
WHERE id IS DISTINCT FROM 'tucaseid' AND reason IS NOT NULL
"""

CSV_LOAD_BY_YEAR_SQL = f"""
WITH {_FIELDS_CTE}, {_VALID_LINES_CTE}
SELECT CASE WHEN tuyear BETWEEN 1900 AND 2100 AND tuyear = floor(tuyear) THEN tuyear::INT ELSE -1 END AS survey_year,
    count(*) AS respondents, count(DISTINCT file_name) AS files, sum(minutes) AS total_minutes
FROM (FROM valid QUALIFY row_number() OVER (PARTITION BY tucaseid ORDER BY received_at DESC, line_id DESC) = 1)
GROUP BY ALL
"""

CONFLICTING_DELIVERIES_SQL = f"""
WITH {_FIELDS_CTE}, {_VALID_LINES_CTE}, respondents AS (
    SELECT tucaseid, count(*) AS deliveries, count(DISTINCT record) AS versions, count(DISTINCT file_name) AS files
    FROM valid GROUP BY tucaseid HAVING versions > 1
), differing AS (
    SELECT tucaseid, place, column_name FROM fields JOIN valid USING (line_id) SEMI JOIN respondents USING (tucaseid)
    WHERE place > 1 GROUP BY ALL HAVING count(DISTINCT [number]) > 1
)
SELECT tucaseid, deliveries, versions, files, count(*)::INT AS differing_columns,
    arg_min(column_name, place) AS first_differing
FROM respondents JOIN differing USING (tucaseid) GROUP BY ALL
"""

DELIVERY_DRIFT_SQL = f"""
WITH sums AS MATERIALIZED (
    SELECT file_name, arrived, activity_class, floor(minutes) AS minutes
    FROM {unpivot_classes_sql(DELIVERED_SUMMARY_SQL)}
    JOIN (SELECT line_id, file_name, min(received_at) OVER (PARTITION BY file_name) AS arrived FROM diary_lines)
        USING (line_id)
    WHERE minutes IS NOT NULL
), steps AS (
    SELECT file.file_name, activity_class, minutes, count(*) FILTER (sums.file_name = file.file_name) AS own,
        count(*) FILTER (sums.arrived < file.arrived) AS earlier
    FROM (SELECT DISTINCT file_name, arrived, activity_class FROM sums) file JOIN sums USING (activity_class)
    GROUP BY ALL
), shares AS (
    SELECT file_name, activity_class, sum(own) OVER whole AS n, sum(earlier) OVER whole AS m,
        abs(sum(own) OVER so_far / n - sum(earlier) OVER so_far / nullif(m, 0)) AS gap
    FROM steps WINDOW whole AS (PARTITION BY file_name, activity_class), so_far AS (whole ORDER BY minutes)
)
SELECT file_name, activity_class, n::BIGINT AS file_rows, m::BIGINT AS earlier_rows, max(gap) AS distance,
    coalesce(distance > 1.63 * sqrt(1 / n + 1 / nullif(m, 0)), false) AS drifted
FROM shares GROUP BY file_name, activity_class, n, m
"""
