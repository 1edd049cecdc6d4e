"""Impute null activity cells from the unreported minutes of each diary day.

A respondent's unreported minutes are allocated to their null cells in proportion to the overall mean minutes of those
activities, or equally if all of those means are zero. Negative cells count as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.clock import MINUTES_PER_DAY
from daytally.functions.wide import (
    array_of,
    array_sum,
    constant_array,
    may_contain_null,
    quoted,
)
from daytally.operators.cells import (
    explode_cells,
    column_name_at,
    positive_cells,
    to_sparse_days,
    to_wide_days,
)
from daytally.operators.rows import evaluate_once
from daytally.operators.summary import summarize
from daytally.plans.report.group_means import group_report
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.tables import read_table

# Disable dictionary encoding to avoid a lookup for every cell written. Zstandard compresses the runs of zeros about as
# well, and a small page size limits buffer memory across hundreds of columns.
_PARQUET_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.page.size": 64 * 1024,
}


def impute_null_cells(diaries: DataFrame, output_path: str | None = None) -> DataFrame:
    """Return `tucaseid`, `activity_code` and `filled_minutes` for each null cell, with respondents deduplicated.

    If `output_path` is set, also write the deduplicated, imputed wide table there (see `repaired_diaries`).
    """
    codes = activity_columns(diaries.columns)
    answer_cols = (
        [quoted(name) for name in diaries.columns if name not in ("tucaseid", *codes)]
        if output_path
        else []
    )
    days = materialize(to_sparse_days(diaries, codes, *answer_cols))
    null_positions = F.filter("cells", lambda cell: cell["value"].isNull())["position"]
    days_with_totals = days.withColumns(
        {"gaps": null_positions, "reported": array_sum(positive_cells()["value"])}
    )
    imputed_df = _allocate_unreported_minutes(
        days_with_totals, column_means(days, len(codes))
    )
    if output_path:
        imputed_cells = F.transform(
            "cells",
            lambda cell: cell.withField(
                "value", F.coalesce(cell["value"], F.col("filled")[cell["position"]])
            ),
        )
        sparse_df = imputed_df.select(
            "tucaseid", *answer_cols, "cells", evaluate_once(F.col("filled"))
        )
        wide_df = to_wide_days(
            sparse_df.withColumn("cells", imputed_cells).drop("filled"), codes
        )
        wide_df.selectExpr(*map(quoted, diaries.columns)).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(output_path)
    imputed_df = imputed_df.where(F.size("gaps") > 0)
    return imputed_df.select(
        "tucaseid", F.explode_outer("filled").alias("position", "filled_minutes")
    ).select(
        "tucaseid",
        column_name_at(codes, F.col("position")).alias("activity_code"),
        "filled_minutes",
    )


def repaired_diaries(diaries: DataFrame) -> DataFrame:
    """Return the wide table with null activity cells imputed and other values unchanged. Wide rows are not shuffled.

    Activity columns become doubles because imputed minutes can be fractional.
    """
    codes = activity_columns(diaries.columns)
    weights = column_means(to_sparse_days(diaries, codes), len(codes))
    cells = F.col("cells")
    null_positions = F.filter(
        F.sequence(F.lit(0), F.lit(len(codes) - 1)),
        lambda position: cells[position].isNull(),
    )
    reported_minutes = array_sum(F.filter(cells, lambda minutes: minutes > 0))
    days = diaries.withColumn("cells", array_of(codes)).withColumns(
        {
            "gaps": F.when(may_contain_null(cells), null_positions),
            "reported": F.when(may_contain_null(cells), reported_minutes),
        }
    )
    impute_exprs = {
        code: f"coalesce({code}, filled[{position}]) AS {code}"
        for position, code in enumerate(codes)
    }
    return _allocate_unreported_minutes(days, weights).selectExpr(
        [impute_exprs.get(name, quoted(name)) for name in diaries.columns]
    )


def column_means(days: DataFrame, width: int) -> list[float]:
    """Compute the mean of each activity column's non-null cells, by position, from the output of `to_sparse_days`."""
    totals = (
        explode_cells(days)
        .groupBy("position")
        .agg(
            F.sum(F.greatest("value", F.lit(0))).alias("minutes"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
        )
    )
    mean = F.try_divide("minutes", days.agg(F.count("*")).scalar() - F.col("nulls"))
    means = dict(totals.select("position", mean).collect())
    return [means.get(position) or 0.0 for position in range(width)]


def _allocate_unreported_minutes(
    days: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add `filled`, a map from each null position in `gaps` to its share of the unreported minutes.

    Daily totals are passed to the lambdas as arguments. Referencing them directly inside a lambda would recompute them
    for every null cell.
    """
    weight_array = constant_array(weights, "double")
    unreported_minutes = F.greatest(MINUTES_PER_DAY - F.col("reported"), F.lit(0))
    null_weights = F.transform("gaps", lambda position: weight_array[position])
    null_count = F.size("gaps")
    totals = F.struct(
        unreported_minutes.alias("open_minutes"),
        array_sum(null_weights).alias("weight"),
    )

    def allocate_minutes(weight: Column, day_totals: Column) -> Column:
        return day_totals["open_minutes"] * F.coalesce(
            F.try_divide(weight, day_totals["weight"]), 1 / null_count
        )

    minutes = F.zip_with(
        null_weights, F.array_repeat(totals, null_count), allocate_minutes
    )
    return days.withColumn(
        "filled", F.when(null_count > 0, F.map_from_arrays("gaps", minutes))
    )


def fill_missing_minutes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the imputed wide table and return the minutes imputed for each null activity cell."""
    return impute_null_cells(
        read_table(spark, data_dir, "diaries"),
        store or new_scratch_path(spark, "repaired-diaries"),
    )


def repaired_diaries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main report on the imputed wide table, so that no hours are dropped because of null cells."""
    return group_report(
        summarize(repaired_diaries(read_table(spark, data_dir, "diaries")))
    )
