"""Distributions underlying the report's means. Exact ranks are computed from histograms to avoid sorting diaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.respondents import GROUP, is_employed
from daytally.operators.ordered import rank_histogram
from daytally.operators.summary import (
    unpivot_non_null_class_hours,
    summarize_respondents,
)
from daytally.operators.totals import mean_hours, merge_totals_exprs, aggregate_totals
from daytally.plans.report.group_means import respondent_summary
from daytally.sources.tables import read_table

PERCENTILES = (10, 25, 50, 75, 90)


def percentiles_of_hours(
    summary: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of hours per group and class, interpolating linearly between adjacent ranks."""
    keys = [*GROUP, "activity_class"]
    ranked = rank_histogram(
        unpivot_non_null_class_hours(summary).groupBy(*keys, "hours").count(),
        keys,
        "hours",
    )

    def hours_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col("hours")))

    def percentile_expr(percent: int) -> Column:
        rank = percent * (F.col("total") - 1) / 100
        lower = hours_at_rank(F.floor(rank))
        upper = hours_at_rank(F.ceil(rank))
        return (lower + (rank - F.floor(rank)) * (upper - lower)).alias(f"p{percent}")

    return (
        ranked.groupBy(*keys, "total")
        .agg(*map(percentile_expr, percentiles))
        .withColumnRenamed("total", "diary_rows")
    )


def hours_by_earnings_decile(diaries: DataFrame) -> DataFrame:
    """Compute mean hours of employed respondents by weekly earnings decile. Ties always fall in the same decile."""
    earners = summarize_respondents(
        diaries.where(is_employed() & (F.col("trernwa") > 0)), "trernwa"
    )
    ranked = rank_histogram(
        aggregate_totals(earners, ["trernwa"]), [], "trernwa", count="diary_rows"
    )
    decile = F.expr("cast(1 + 10 * below DIV total AS int)").alias("decile")
    deciles = ranked.groupBy(decile).agg(
        F.min("trernwa").alias("min_earnings"),
        F.max("trernwa").alias("max_earnings"),
        *merge_totals_exprs(),
    )
    respondent_count = F.col("diary_rows").alias("respondents")
    return deciles.select(
        "decile", respondent_count, "min_earnings", "max_earnings", *mean_hours()
    )


def hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of daily hours per group and class."""
    return percentiles_of_hours(respondent_summary(spark, data_dir))


def time_use_by_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily hours of employed respondents by earnings decile."""
    return hours_by_earnings_decile(read_table(spark, data_dir, "diaries"))
