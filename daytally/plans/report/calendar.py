"""Calendar breakdowns of the report: year-over-year trends and weekday, weekend and holiday means."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.means import share_within, zero_within_tolerance
from daytally.functions.respondents import GROUP, is_weekend
from daytally.operators.summary import (
    unpivot_class_hours,
    unpivot_non_null_class_hours,
    summarize,
)
from daytally.sources.tables import read_table

DAY_KINDS = ("weekday", "weekend", "holiday")


def hours_by_year(diaries: DataFrame) -> DataFrame:
    """Compute mean hours by group, class and year, and the year-over-year change (null if the prior year is absent)."""
    days = unpivot_non_null_class_hours(
        summarize(diaries.where(F.col("tuyear").isNotNull()), "tuyear")
    )
    means = days.groupBy("tuyear", *GROUP, "activity_class").agg(
        F.count("*").alias("diary_rows"), F.avg("hours").alias("mean_hours")
    )
    window = Window.partitionBy(*GROUP, "activity_class").orderBy("tuyear")
    prior_year_hours = F.when(
        F.lag("tuyear").over(window) + 1 == F.col("tuyear"),
        F.lag("mean_hours").over(window),
    )
    return means.withColumn(
        "change_hours", zero_within_tolerance(F.col("mean_hours") - prior_year_hours)
    )


def decompose_changes(diaries: DataFrame) -> DataFrame:
    """Apply the Kitagawa decomposition to each activity class's year-over-year change in mean hours.

    `composition_hours` is the effect of changes in the groups' shares of the diaries, and `behavior_hours` the effect
    of changes in time use within groups. A group missing in one of the two years is attributed to composition.
    """
    weight = share_within("diary_rows", "tuyear", "activity_class").alias("weight")
    group_stats = hours_by_year(diaries).withColumn(
        "part", F.struct(weight, F.col("mean_hours").alias("hours"))
    )
    # Emit each row twice: for its own year's change and as the baseline for the following year.
    offset = F.col("offset")
    year_pairs = (
        group_stats.withColumn("offset", F.explode(F.lit([0, 1])))
        .groupBy((F.col("tuyear") + offset).alias("tuyear"), "activity_class", *GROUP)
        .agg(
            *[
                F.max(F.when(offset == lag, F.col("part"))).alias(period)
                for lag, period in enumerate(["new", "old"])
            ]
        )
    )
    new_weight, old_weight = (
        F.coalesce(f"{period}.weight", F.lit(0.0)) for period in ("new", "old")
    )
    new_hours = F.coalesce("new.hours", "old.hours")
    old_hours = F.coalesce("old.hours", "new.hours")
    changes = year_pairs.groupBy("tuyear", "activity_class").agg(
        F.sum(new_weight * new_hours).alias("mean_hours"),
        F.sum(new_weight * new_hours - old_weight * old_hours).alias("change_hours"),
        F.sum((new_weight - old_weight) * (new_hours + old_hours) / 2).alias(
            "composition_hours"
        ),
        F.sum((new_weight + old_weight) / 2 * (new_hours - old_hours)).alias(
            "behavior_hours"
        ),
        ((F.count("new") > 0) & (F.count("old") > 0)).alias("has_both_years"),
    )
    return changes.where("has_both_years").drop("has_both_years")


def hours_by_kind_of_day(diaries: DataFrame) -> DataFrame:
    """Compute each group's mean hours per activity class on weekdays, weekends and holidays.

    `week_hours` sums five weekdays and two weekend days, which corrects for the oversampling of weekends.
    """
    day_kind = (
        F.when(F.col("trholiday") == 1, "holiday")
        .when(is_weekend(), "weekend")
        .when(F.col("tudiaryday").between(2, 6), "weekday")
    )
    days = unpivot_class_hours(
        summarize(diaries.where(day_kind.isNotNull()), day_kind.alias("kind"))
    )
    means = days.groupBy(*GROUP, "activity_class").agg(
        *[
            F.avg(F.when(F.col("kind") == name, F.col("hours"))).alias(f"{name}_hours")
            for name in DAY_KINDS
        ]
    )
    return means.withColumn(
        "week_hours", 5 * F.col("weekday_hours") + 2 * F.col("weekend_hours")
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's mean daily hours by year."""
    return hours_by_year(read_table(spark, data_dir, "diaries"))


def trend_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year-over-year change in hours into sample composition and behaviour effects."""
    return decompose_changes(read_table(spark, data_dir, "diaries"))


def typical_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's mean hours on weekdays, weekends and holidays, and its weekly total."""
    return hours_by_kind_of_day(read_table(spark, data_dir, "diaries"))
