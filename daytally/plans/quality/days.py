"""Detect diary days with implausible totals or outlier hours."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.means import FLOAT_TOLERANCE, minutes_sql
from daytally.functions.respondents import GROUP
from daytally.notices import notify
from daytally.operators.rows import filter_without_pushdown
from daytally.operators.summary import (
    unpivot_non_null_class_hours,
    summarize,
    summarize_respondents,
)
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

# 24.1 hours.
TOO_MANY_MINUTES = 1446
Z_LIMIT = 3.0


@dataclass(frozen=True)
class DayCheckResult:
    """The result of `find_implausible_days`."""

    days: DataFrame
    count: int

    @property
    def passed(self) -> bool:
        return self.count == 0


def with_day_total(summary: DataFrame) -> DataFrame:
    """Add `total_hours`, the sum of the three activity classes, or null if any of them is null."""
    return summary.withColumn(
        "total_hours", F.col("primary_needs") + F.col("work") + F.col("other")
    )


def find_implausible_days(summary: DataFrame) -> DayCheckResult:
    """Find days whose total classified hours are <= 0 or >= 24.1. Null totals are skipped."""
    minutes = F.expr(minutes_sql("total_hours"))
    days = materialize(
        filter_without_pushdown(
            with_day_total(summary), (minutes <= 0) | (minutes >= TOO_MANY_MINUTES)
        )
    )
    result = DayCheckResult(days, days.count())
    notify(
        "day check %s: %d implausible days",
        "passed" if result.passed else "failed",
        result.count,
    )
    return result


def find_unusual_days(diaries: DataFrame, z_threshold: float = Z_LIMIT) -> DataFrame:
    """Find respondents' activity class hours more than `z_threshold` standard deviations from their group's mean."""
    keys = [*GROUP, "activity_class"]
    days = unpivot_non_null_class_hours(summarize_respondents(diaries))
    # Twelve groups times three classes, so small enough to broadcast.
    group_stats = days.groupBy(*keys).agg(
        F.avg("hours").alias("group_mean"), F.stddev_samp("hours").alias("deviation")
    )
    z_score = F.try_divide(F.col("hours") - F.col("group_mean"), "deviation").alias(
        "z_score"
    )
    scored = days.join(F.broadcast(group_stats), keys).select(
        "tucaseid",
        "activity_class",
        *GROUP,
        F.col("hours").alias("class_hours"),
        "group_mean",
        z_score
    )
    return scored.where(F.abs("z_score") > z_threshold + FLOAT_TOLERANCE)


def implausible_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days whose total classified hours are <= 0 or >= 24.1."""
    return find_implausible_days(
        summarize(read_table(spark, data_dir, "diaries"), "tucaseid")
    ).days


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report respondents whose hours are outliers within their group."""
    return find_unusual_days(read_table(spark, data_dir, "diaries"))
