"""Parse delivered CSV lines into typed records."""

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.activities import activity_columns
from daytally.functions.respondents import GROUP_SOURCE_COLUMNS
from daytally.functions.wide import count_nulls, sum_ignoring_nulls
from daytally.operators.csv_rows import parse_typed_rows
from daytally.sources.tables import diary_columns, read_table, spread

DIGEST_FIELDS = (*GROUP_SOURCE_COLUMNS, "tufnwgtp")


def digest_records(records: DataFrame, *keys: str) -> DataFrame:
    """Summarize wide typed records as `keys`, the main survey fields, the null field count and total minutes."""
    fields = [name for name in records.columns if name not in keys]
    return records.select(
        *keys,
        *DIGEST_FIELDS,
        count_nulls(fields).alias("null_fields"),
        sum_ignoring_nulls(activity_columns(fields)).alias("total_minutes"),
    )


def csv_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines, with the ID as a string and all other fields as doubles, and summarize each row."""
    columns = diary_columns(spark, data_dir)
    records = parse_typed_rows(
        spread(read_table(spark, data_dir, "diary_lines")), columns, "line_id"
    )
    return digest_records(records, "line_id", columns[0])
