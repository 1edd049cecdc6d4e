"""Reports for custom activity classification schemes, defined by analysts as prioritized prefix rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.respondents import GROUP, group_labels, in_labor_force
from daytally.functions.wide import array_of, may_contain_null
from daytally.operators.cells import build_column_lookup, unpack_cells
from daytally.operators.skew import lookup_join
from daytally.sources.tables import read_table

# Sentinel position assigned to every class, used as the join key for each group's row count.
_ROW_COUNT_POSITION = -1


def assign_columns(codes: Sequence[str], rules: DataFrame) -> DataFrame:
    """Map each code to a `class_name` per `scheme`, using the matching rule with the lowest (`priority`, `rule_id`)."""
    prefix_array = F.transform(
        F.sequence(F.lit(0), F.length("code")),
        lambda length: F.substring("code", 1, length),
    )
    prefixes = build_column_lookup(rules.sparkSession, codes, "code").withColumn(
        "code_prefix", F.explode(prefix_array)
    )
    matched_class = F.min_by("class_name", F.struct("priority", "rule_id")).alias(
        "class_name"
    )
    return (
        prefixes.join(rules, "code_prefix")
        .groupBy("scheme", "position", "code")
        .agg(matched_class)
    )


def report_by_schemes(diaries: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute unrounded mean hours per scheme, class and group. A null cell makes that row's class total null.

    Diaries are pre-aggregated per column before the rules are applied, so additional schemes add very little cost.
    """
    codes = activity_columns(diaries.columns)
    class_lookup = assign_columns(codes, rules).drop("code")
    count_lookup = class_lookup.withColumn(
        "position", F.lit(_ROW_COUNT_POSITION)
    ).distinct()
    totals = lookup_join(
        _pooled_column_totals(diaries, codes),
        class_lookup.unionByName(count_lookup),
        ["position"],
    )

    keys = ["scheme", "class_name", *GROUP]
    pool_totals = totals.groupBy(*keys, "pool").agg(
        F.sum("minutes").alias("minutes"),
        F.max("null_rows").alias("null_rows"),
        F.sum("all_rows").alias("all_rows"),
    )
    class_totals = pool_totals.groupBy(*keys).agg(
        (F.sum("all_rows") - F.sum("null_rows")).alias("diary_rows"),
        F.sum(F.when(F.col("null_rows") == 0, F.col("minutes"))).alias("minutes"),
    )
    return class_totals.select(
        *keys,
        "diary_rows",
        F.try_divide("minutes", 60 * F.col("diary_rows")).alias("mean_hours")
    )


def _pooled_column_totals(diaries: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Aggregate minutes and null counts per group, pool and column, and append each group's row count.

    A group's complete rows share one `pool` key. Respondents with a null cell are aggregated separately, because the
    scheme determines which of their other cells fall in the same class and must also be excluded.
    """
    labor_force = diaries.where(in_labor_force())
    pool_key = F.when(may_contain_null(F.col("cells")), F.col("tucaseid")).alias("pool")
    packed = labor_force.select(
        "tucaseid", *group_labels(), array_of(codes).alias("cells")
    )
    cells = unpack_cells(packed.select(*GROUP, pool_key, "cells"))
    totals = cells.groupBy(*GROUP, "pool", "position").agg(
        F.sum("value").alias("minutes"),
        F.count_if(F.col("value").isNull()).alias("null_rows"),
    )
    counts = labor_force.groupBy(*group_labels()).agg(F.count("*").alias("all_rows"))
    counts = counts.withColumns(
        {
            "position": F.lit(_ROW_COUNT_POSITION),
            "minutes": F.lit(0),
            "null_rows": F.lit(0),
        }
    )
    return totals.unionByName(counts, allowMissingColumns=True)


def custom_scheme_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for each custom activity classification scheme."""
    return report_by_schemes(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "class_rules"),
    )
