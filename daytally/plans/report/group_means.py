"""Build the main report and its underlying summary from the typed wide table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.means import rounded_mean
from daytally.functions.respondents import GROUP
from daytally.operators.summary import summarize, summarize_respondents
from daytally.operators.totals import (
    merge_totals_exprs,
    rounded_hours,
    aggregate_totals,
)
from daytally.sources.tables import read_table

PREVIEW_ROWS = 20
POOLED = "all"


def group_report(summary: DataFrame) -> DataFrame:
    """Compute unweighted mean hours per group and class, rounded half up to one decimal and sorted by group.

    Null hours are ignored independently for each class.
    """
    return summary.groupBy(*GROUP).agg(*map(rounded_mean, CLASSES)).orderBy(*GROUP)


def print_report(report: DataFrame) -> None:
    """Print the first `PREVIEW_ROWS` rows as a table."""
    report.show(PREVIEW_ROWS, truncate=False)


def report_with_margins(summary: DataFrame) -> DataFrame:
    """Build the report with all subtotals and the grand total. Rolled-up dimensions are labeled 'all'.

    Cubing the twelve pre-aggregated group totals gives row-level means without expanding each input row eight times.
    """
    margins = aggregate_totals(summary, GROUP).cube(*GROUP).agg(*merge_totals_exprs())
    labels = [F.coalesce(F.col(label), F.lit(POOLED)).alias(label) for label in GROUP]
    return margins.select(*labels, "diary_rows", *rounded_hours())


def days_with_most_work(diaries: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top `limit` respondents by work hours, ranked in `row_no`. Ties are broken by ascending ID."""
    sort_order = [F.desc_nulls_last("work"), F.asc("tucaseid")]
    top_rows = (
        summarize_respondents(diaries)
        .orderBy(*sort_order)
        .limit(limit)
        .where(F.col("work").isNotNull())
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("row_no"), "*"
    ).orderBy("row_no")


def respondent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three group labels and three daily hour totals for each labor-force diary."""
    return summarize(read_table(spark, data_dir, "diaries"))


def time_use_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours of primary needs, work and leisure by employment, sex and age."""
    return group_report(respondent_summary(spark, data_dir))


def report_all_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with all subtotals and the grand total."""
    return report_with_margins(respondent_summary(spark, data_dir))


def longest_work_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty diary days by work hours."""
    return days_with_most_work(read_table(spark, data_dir, "diaries"))
