"""Detect respondent records delivered more than once with conflicting values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.cells import column_name_at, unpack_cells
from daytally.operators.csv_rows import (
    is_valid_id,
    is_well_formed,
    validate_lines,
    parse_numeric_fields,
    respondent_id,
)
from daytally.operators.rows import filter_without_pushdown
from daytally.operators.skew import lookup_join
from daytally.sources.scratch import materialize
from daytally.sources.tables import diary_columns, read_table


def find_conflicts(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per respondent whose well-formed lines differ in value, summarizing the differing columns.

    To avoid pairwise comparisons, a column differs if its count of agreeing versions is below the total version count.
    """
    id_col = columns[0]
    deliveries = materialize(
        _parse_lines_with_duplicate_ids(lines, columns)
        .groupBy(id_col, "numbers", "file_name")
        .count()
    )
    delivery_counts = deliveries.groupBy(id_col).agg(
        F.sum("count").alias("deliveries"), F.count_distinct("file_name").alias("files")
    )
    versions = deliveries.select(id_col, F.col("numbers").alias("cells")).distinct()
    version_counts = (
        versions.groupBy(id_col)
        .agg(F.count("*").alias("versions"))
        .where(F.col("versions") > 1)
    )

    # The sparse format omits zeros, so a version with a zero is missing from that column's count.
    is_uniform = (F.count("value") == 0) | (
        (F.count("value") == F.count("*")) & (F.min("value") == F.max("value"))
    )
    agreeing_count = F.when(is_uniform, F.count("*")).otherwise(0).alias("agreeing")
    column_agreement = (
        unpack_cells(versions).groupBy(id_col, "position").agg(agreeing_count)
    )
    differences = (
        column_agreement.join(version_counts, id_col)
        .where(F.col("agreeing") < F.col("versions"))
        .groupBy(id_col, "versions")
        .agg(
            F.count("*").cast("int").alias("differing_columns"),
            F.min("position").alias("position"),
        )
    )
    first_differing = column_name_at(columns[1:], F.col("position")).alias(
        "first_differing"
    )
    return differences.join(delivery_counts, id_col).select(
        id_col, "deliveries", "versions", "files", "differing_columns", first_differing
    )


def _parse_lines_with_duplicate_ids(
    lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse the well-formed lines whose ID occurs more than once. Lines with a unique ID are never split."""
    keyed_lines = lines.select(
        "line_id", "file_name", "raw_line", respondent_id(columns)
    )
    id_counts = (
        keyed_lines.where(is_valid_id(F.col(columns[0]))).groupBy(columns[0]).count()
    )
    duplicates = lookup_join(
        keyed_lines,
        id_counts.where(F.col("count") > 1).drop("count"),
        columns[:1],
        "left_semi",
    )
    valid_lines = filter_without_pushdown(
        validate_lines(duplicates, columns), is_well_formed()
    )
    return valid_lines.select(
        columns[0], "file_name", parse_numeric_fields(columns).alias("numbers")
    )


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report respondents with conflicting delivered records, and where the records differ."""
    return find_conflicts(
        read_table(spark, data_dir, "diary_lines"), diary_columns(spark, data_dir)
    )
