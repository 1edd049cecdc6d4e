"""Partial aggregates of a summary that can be stored, merged, retracted and finalized into means at any time.

Each group's totals hold `diary_rows` and, per class, the sum of minutes and the count of non-null days. Whole minutes
sum exactly, so the result does not depend on merge order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.means import minutes_sql, rounded_hours_sql
from daytally.functions.respondents import GROUP
from daytally.functions.wide import constant_array

TOTAL_COLUMNS = (
    "diary_rows",
    *[f"{label}_{metric}" for label in CLASSES for metric in ("minutes", "days")],
)


def aggregate_totals(
    summary: DataFrame, keys: Sequence[str], sign: Column | None = None
) -> DataFrame:
    """Aggregate summary rows into totals per key. Rows with a `sign` of -1 are retracted instead of added."""
    sign = F.lit(1) if sign is None else sign
    agg_exprs = [F.sum(sign).alias("diary_rows")]
    for label in CLASSES:
        agg_exprs.append(
            F.sum(sign * F.coalesce(F.expr(minutes_sql(label)), F.lit(0.0))).alias(
                f"{label}_minutes"
            )
        )
        agg_exprs.append(
            F.sum(F.when(F.col(label).isNotNull(), sign).otherwise(0)).alias(
                f"{label}_days"
            )
        )
    return summary.groupBy(*keys).agg(*agg_exprs)


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge rows of totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def accumulate_years(
    totals: DataFrame, year_column: str, years: Sequence[int]
) -> DataFrame:
    """Return each group's cumulative totals by year, including any of `years` in which it has no new rows."""
    year_spine = (
        totals.select(*GROUP)
        .distinct()
        .withColumn(year_column, F.explode(constant_array(years, "int")))
    )
    yearly = (
        totals.unionByName(year_spine, allowMissingColumns=True)
        .groupBy(year_column, *GROUP)
        .agg(*merge_totals_exprs())
    )
    window = Window.partitionBy(*GROUP).orderBy(year_column)
    cumulative = yearly.select(
        year_column,
        *GROUP,
        *[F.sum(name).over(window).alias(name) for name in TOTAL_COLUMNS],
    )
    return cumulative.where(F.col("diary_rows") > 0)


def mean_hours() -> list[Column]:
    """Return the unrounded mean hours per class from a row of totals, or null if the day count is zero."""
    return [
        F.try_divide(f"{label}_minutes", 60 * F.col(f"{label}_days")).alias(label)
        for label in CLASSES
    ]


def rounded_hours() -> list[Column]:
    """Return `mean_hours` rounded half up to one decimal place."""
    return [
        F.expr(rounded_hours_sql(f"{label}_minutes", f"{label}_days")).alias(label)
        for label in CLASSES
    ]
