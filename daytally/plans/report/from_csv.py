"""Build the main report directly from CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from daytally.functions.activities import (
    CLASSES,
    UNCLASSIFIED,
    SchemaMismatchError,
    classify_columns,
)
from daytally.functions.csv_text import to_numbers, unquote_line
from daytally.functions.respondents import GROUP, GROUP_SOURCE_COLUMNS
from daytally.functions.wide import array_of
from daytally.notices import notify
from daytally.operators.csv_rows import expand_numeric_columns, summarize_lines
from daytally.operators.rows import evaluate_once
from daytally.operators.summary import require_label_columns, summarize
from daytally.plans.report.group_means import group_report, print_report
from daytally.sources.csv_files import (
    read_with_schema,
    read_header,
    read_with_inferred_schema,
    read_lines,
)
from daytally.sources.scratch import materialize
from daytally.sources.tables import diary_columns, read_table, spread


def summarize_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_schema: bool = False,
    has_quotes: bool = True,
) -> DataFrame:
    """Summarize the CSV files at `path`, which must all have the same header.

    Files are read with `schema`, which defaults to the `diary_schema` of their header. With `infer_schema`, types are
    inferred from all records instead. In both cases the input's column names are classified, and unclassified columns
    are reported. Raises `SchemaMismatchError` if a class has no columns, a file has a different header, or the schema
    declares minutes or survey answers as strings.
    """
    if infer_schema and schema:
        raise ValueError("give a schema or ask for inference, not both")
    if infer_schema:
        return summarize_inferred(read_with_inferred_schema(spark, path, has_quotes))

    columns = (
        schema.names if schema else read_header(spark, path, has_quotes=has_quotes)
    )
    required_cols = _needed_columns(columns)
    if schema:
        if string_cols := [
            name for name in required_cols if schema[name].dataType == StringType()
        ]:
            raise SchemaMismatchError(
                f"minutes and answers must be declared as numbers: {', '.join(string_cols)}"
            )
        if any(schema[name].dataType != DoubleType() for name in required_cols):
            return summarize(read_with_schema(spark, path, schema, has_quotes))
        read_header(spark, path, columns, has_quotes)
    # Doubles can be summed directly from the raw line, without building the wide row.
    lines = read_lines(spark, path)
    if has_quotes:
        lines = lines.withColumn("raw_line", unquote_line(F.col("raw_line")))
    return summarize_lines(lines, columns)


def summarize_inferred(diaries: DataFrame, *keep_cols: str) -> DataFrame:
    """Summarize a table with an inferred schema, parsing numeric columns inferred as strings due to invalid values."""
    required_cols = set(_needed_columns(diaries.columns))
    if string_cols := [
        name
        for name, dtype in diaries.dtypes
        if name in required_cols and dtype == "string"
    ]:
        parsed = diaries.select(
            "*", evaluate_once(to_numbers(array_of(string_cols)).alias("numbers"))
        )
        diaries = expand_numeric_columns(parsed.drop(*string_cols), string_cols)
    return summarize(diaries, *keep_cols)


def exported_hours(spark: SparkSession, path: str, *keep_cols: str) -> DataFrame:
    """Read CSV files with schema inference and return `keep_cols` and class hours for each labor-force record."""
    return summarize_inferred(read_with_inferred_schema(spark, path), *keep_cols).drop(
        *GROUP
    )


def run_csv_report(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_schema: bool = False,
    has_quotes: bool = True,
) -> DataFrame:
    """Print and return the sorted report for the CSV files at `path`. See `summarize_csv` for the read options."""
    report = materialize(
        group_report(summarize_csv(spark, path, schema, infer_schema, has_quotes))
    ).orderBy(*GROUP)
    print_report(report)
    return report


def _needed_columns(columns: Sequence[str]) -> list[str]:
    cols_by_class = classify_columns(columns)
    require_label_columns(columns)
    notify(
        "%d columns fall in no class: %s",
        len(cols_by_class[UNCLASSIFIED]),
        ", ".join(cols_by_class[UNCLASSIFIED]),
    )
    return [
        *GROUP_SOURCE_COLUMNS,
        *(name for class_name in CLASSES for name in cols_by_class[class_name]),
    ]


def delivered_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report from a landing table of raw CSV lines."""
    lines = spread(read_table(spark, data_dir, "diary_lines"))
    return group_report(summarize_lines(lines, diary_columns(spark, data_dir)))
