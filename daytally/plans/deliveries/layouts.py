"""Header classification, schema inference and combined reporting for files with differing column layouts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES, UNCLASSIFIED, classify_code
from daytally.functions.csv_text import (
    FIELD_TYPES,
    is_blank,
    split_fields,
    to_number,
    to_numbers,
    type_rank,
)
from daytally.functions.respondents import (
    GROUP_SOURCE_COLUMNS,
    group_labels,
    in_labor_force,
)
from daytally.functions.wide import array_sum, constant_array
from daytally.notices import notify
from daytally.operators.rows import filter_without_pushdown
from daytally.operators.skew import lookup_join
from daytally.plans.report.group_means import group_report
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.tables import read_table, spread

HEADER_LINE_NO = 1
COUNT_NAMES = {
    "primary_needs": "primary_columns",
    "work": "work_columns",
    "other": "other_columns",
    UNCLASSIFIED: "unclassified_columns",
}


def header_columns(lines: DataFrame) -> DataFrame:
    """Return `file_name`, zero-based `position` and trimmed `column_name` per header field, skipping blank headers."""
    headers = lines.where(
        (F.col("line_no") == HEADER_LINE_NO) & ~is_blank(F.col("raw_line"))
    )
    fields = headers.select(
        "file_name",
        F.posexplode(split_fields(F.col("raw_line"))).alias("position", "field"),
    )
    return fields.select("file_name", "position", F.trim("field").alias("column_name"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its class and grouping column positions, unclassified names and `skip_reason`.

    The reason is null for files that can be used in the report.
    """
    columns = header_columns(lines).withColumn(
        "activity_class", classify_code(F.col("column_name"))
    )
    headers = columns.groupBy("file_name").agg(
        F.sort_array(
            F.collect_list(F.struct("position", "column_name", "activity_class"))
        ).alias("header")
    )
    files = lines.select("file_name").distinct().join(headers, "file_name", "left")

    def filter_header(field: str, value: str) -> Column:
        return F.filter(
            F.coalesce("header", F.array()), lambda column: column[field] == value
        )

    layouts = files.select(
        "file_name",
        F.col("header").isNotNull().alias("has_header"),
        *[
            filter_header("activity_class", label)["position"].alias(label)
            for label in COUNT_NAMES
        ],
        *[
            filter_header("column_name", name)["position"].alias(name)
            for name in GROUP_SOURCE_COLUMNS
        ],
        filter_header("activity_class", UNCLASSIFIED)["column_name"].alias(
            "unclassified_names"
        ),
    )
    return layouts.withColumn("skip_reason", _skip_reason()).drop("has_header")


def _skip_reason() -> Column:
    reason = F.when(~F.col("has_header"), "no header")
    for name in GROUP_SOURCE_COLUMNS:
        reason = reason.when(F.size(name) == 0, f"no {name} column").when(
            F.size(name) > 1, f"repeated {name}"
        )
    for label in CLASSES:
        reason = reason.when(F.size(label) == 0, f"no {label} column")
    return reason


def classify_headers(layouts: DataFrame) -> DataFrame:
    """Return each file's column count per class, its unclassified names and whether it is usable in the report."""
    return layouts.select(
        "file_name",
        *[F.size(label).alias(name) for label, name in COUNT_NAMES.items()],
        F.array_join("unclassified_names", ",").alias("unclassified_names"),
        F.col("skip_reason").isNull().alias("usable"),
    )


def skipped_files(layouts: DataFrame) -> DataFrame:
    """Return the files excluded from the report, with the first failed check as `reason`."""
    return layouts.where(F.col("skip_reason").isNotNull()).select(
        "file_name", F.col("skip_reason").alias("reason")
    )


def summarize_by_layout(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Summarize the records of usable files, parsing each line with its own file's column positions."""
    usable_layouts = layouts.where(F.col("skip_reason").isNull()).select(
        "file_name",
        *CLASSES,
        *[F.get(name, 0).alias(name) for name in GROUP_SOURCE_COLUMNS],
    )
    records = lines.where(F.col("line_no") != HEADER_LINE_NO).select(
        "file_name", "line_no", "raw_line"
    )
    records = lookup_join(records, usable_layouts, ["file_name"]).withColumn(
        "fields", split_fields(F.col("raw_line"))
    )
    group_fields = {
        name: to_number(F.get("fields", name)) for name in GROUP_SOURCE_COLUMNS
    }

    def sum_hours(label: str) -> Column:
        fields = F.array_remove(
            F.transform(label, lambda position: F.get("fields", position)), "0"
        )
        return (array_sum(to_numbers(fields)) / 60).alias(label)

    return filter_without_pushdown(
        records.withColumns(group_fields), in_labor_force()
    ).select(*group_labels(), *map(sum_hours, CLASSES))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all non-empty values for each header column of each file.

    Types are ranked from narrow to wide, so a column's type is a simple max that is partially aggregated within each
    task before the shuffle. Columns without values default to string.
    """
    records = lines.where(F.col("line_no") != HEADER_LINE_NO)
    fields = records.select(
        "file_name",
        F.posexplode(split_fields(F.col("raw_line"))).alias("position", "field"),
    )
    values = fields.withColumn("field", F.trim("field")).where(F.col("field") != "")
    type_stats = values.groupBy("file_name", "position").agg(
        F.max(type_rank(F.col("field"))).alias("rank"),
        F.count("*").alias("value_count"),
    )
    return (
        header_columns(lines)
        .join(type_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            "column_name",
            F.coalesce(
                constant_array(FIELD_TYPES, "string")[F.col("rank")], F.lit("string")
            ).alias("inferred_type"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
        )
    )


def header_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each partner file's columns and flag whether the file is usable in the report."""
    return classify_headers(file_layouts(read_table(spark, data_dir, "partner_lines")))


def skipped_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the partner files excluded from the report, with the reason for each."""
    return skipped_files(file_layouts(read_table(spark, data_dir, "partner_lines")))


def mixed_layout_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build one report from partner files whose columns differ in number, order and granularity."""
    lines = read_table(spark, data_dir, "partner_lines")
    layouts = materialize(file_layouts(lines))
    path = store or new_scratch_path(spark, "skipped-files")
    skipped_files(layouts).write.parquet(path)
    notify("the skipped files are listed with their reasons in %s", path)
    return group_report(summarize_by_layout(spread(lines), layouts))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each partner file."""
    return infer_column_types(spread(read_table(spark, data_dir, "partner_lines")))
