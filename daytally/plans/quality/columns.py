"""Column-level checks on the wide table: profiling, codebook validation and bucket audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from daytally.functions.activities import activity_columns
from daytally.functions.respondents import (
    GROUP_SOURCE_COLUMNS,
    group_labels,
    in_labor_force,
)
from daytally.functions.wide import array_of, constant_array
from daytally.operators.cells import column_name_at, unpivot_nonzero_cells
from daytally.operators.column_stats import compute_column_stats
from daytally.operators.skew import Lookup
from daytally.sources.tables import read_table


def profile_columns(diaries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, zero and negative counts, min, max, mean and sample standard deviation per numeric column."""
    return compute_column_stats(
        unpivot_nonzero_cells(diaries, columns), diaries, columns
    ).select(
        "column_name",
        "null_count",
        "zero_count",
        "negative_count",
        "min_value",
        "max_value",
        "mean_value",
        F.sqrt("variance").alias("stddev_value"),
    )


def find_violations(diaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Find integer answers outside all of their column's allowed ranges, with the respondent count and lowest id.

    A column without ranges is not checked, and null is never a violation. Only the violations are shuffled.
    """
    integer_cols = [
        column.name for column in diaries.schema if column.dataType == IntegerType()
    ]
    answer_cols = sorted(
        set(integer_cols) - {"tucaseid", *activity_columns(diaries.columns)}
    )
    position = (
        F.array_position(constant_array(answer_cols, "string"), F.col("column_name"))
        - 1
    ).cast("int")
    range_lookup = Lookup.of(
        ranges.select(position.alias("position"), "low_value", "high_value")
    )
    positions_with_ranges = range_lookup.table.agg(F.collect_set("position")).scalar()

    value = F.col("bad_value")
    answers = diaries.select(
        "tucaseid", F.posexplode(array_of(answer_cols)).alias("position", "bad_value")
    )
    answers = answers.where(
        value.isNotNull() & F.array_contains(positions_with_ranges, F.col("position"))
    )
    in_range = value.between(F.col("low_value"), F.col("high_value"))
    return (
        range_lookup.join(answers, ["position"], "left_anti", in_range)
        .groupBy(
            column_name_at(answer_cols, F.col("position")).alias("column_name"),
            "bad_value",
        )
        .agg(
            F.count_distinct("tucaseid").alias("respondents"),
            F.min("tucaseid").alias("first_tucaseid"),
        )
    )


def audit_buckets(diaries: DataFrame) -> DataFrame:
    """Return the bucket, total rows and rows included in the report per raw value of the three grouping columns."""
    combinations = diaries.groupBy(*GROUP_SOURCE_COLUMNS).count()
    buckets = [
        F.struct(
            F.lit(column).alias("source_column"),
            F.col(column).alias("raw_value"),
            label.alias("bucket"),
        )
        for column, label in zip(GROUP_SOURCE_COLUMNS, group_labels())
    ]
    included_count = F.when(in_labor_force(), F.col("count")).otherwise(0).alias("kept")
    return (
        combinations.select(F.inline(F.array(*buckets)), "count", included_count)
        .groupBy("source_column", "raw_value", "bucket")
        .agg(F.sum("count").alias("diary_rows"), F.sum("kept").alias("kept_rows"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column except the id, to help detect empty, constant and out-of-range columns."""
    diaries = read_table(spark, data_dir, "diaries")
    return profile_columns(
        diaries, [name for name in diaries.columns if name != "tucaseid"]
    )


def codebook_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey answers outside the ranges allowed by the codebook."""
    return find_violations(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "answer_ranges"),
    )


def bucket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how raw values map to employment, sex and age buckets."""
    return audit_buckets(read_table(spark, data_dir, "diaries"))
