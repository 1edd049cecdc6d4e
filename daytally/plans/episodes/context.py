"""Aggregate episodes by time of day and by companion for each demographic group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import classify_code
from daytally.functions.clock import (
    MINUTES_PER_DAY,
    has_plausible_duration,
    minutes_in_slot,
    overlapping_slots,
    to_epoch_minutes,
)
from daytally.functions.means import share_within
from daytally.functions.respondents import age_label, working_label
from daytally.operators.skew import HotKeys
from daytally.operators.summary import select_labor_force
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

QUARTER_MINUTES = 15
ALONE = "alone"


def labelled_episodes(
    episodes: DataFrame, diaries: DataFrame, label: Column, *columns: Column | str
) -> DataFrame:
    """Return deduplicated episodes of labor force respondents, with their IDs, `columns` and the respondent's `label`."""
    hot_keys = HotKeys.find(episodes, ["tucaseid"])
    # Force a sort-merge join: Spark underestimates this two-column projection of the wide table and would broadcast it.
    respondents = select_labor_force(diaries, label).hint("merge")
    return hot_keys.join(
        hot_keys.distinct(episodes.select("tucaseid", "episode_id", *columns)),
        respondents,
    )


def profile_by_quarter(episodes: DataFrame, diaries: DataFrame) -> DataFrame:
    """Sum minutes by employment status, 15-minute time-of-day slot and activity class across all dates."""
    valid_episodes = episodes.where(
        F.col("started_at").isNotNull() & has_plausible_duration()
    )
    activity_class = classify_code(F.col("activity_code")).alias("activity_class")
    minute_of_day = F.pmod(
        to_epoch_minutes(F.col("started_at")), F.lit(MINUTES_PER_DAY)
    ).alias("start")
    labelled = labelled_episodes(
        valid_episodes,
        diaries,
        working_label(),
        activity_class,
        minute_of_day,
        "duration_min",
    )
    # Pre-aggregate episodes that differ only in date and respondent, so each group is exploded into slots only once.
    interval_counts = labelled.groupBy(
        "working", "activity_class", "start", "duration_min"
    ).count()
    start = F.col("start")
    end = F.col("start") + F.col("duration_min")
    slot = F.col("quarter")
    slot_of_day = (
        (slot % (MINUTES_PER_DAY // QUARTER_MINUTES)).cast("int").alias("quarter_no")
    )
    totals = (
        interval_counts.withColumn(
            "quarter", F.explode(overlapping_slots(start, end, QUARTER_MINUTES))
        )
        .groupBy("working", slot_of_day, "activity_class")
        .agg(
            F.sum(
                F.col("count") * minutes_in_slot(start, end, slot, QUARTER_MINUTES)
            ).alias("total_minutes")
        )
    )
    return totals.withColumn(
        "share", share_within("total_minutes", "working", "quarter_no")
    )


def companions_by_age(episodes: DataFrame, diaries: DataFrame) -> DataFrame:
    """Aggregate time by age group and companion type. An episode counts in full for each distinct companion.

    `mean_hours` is averaged over all respondents in the age group who were asked about companions at least once.
    """
    valid_episodes = episodes.where(
        has_plausible_duration() & F.col("companions").isNotNull()
    )
    labelled = labelled_episodes(
        valid_episodes, diaries, age_label(), "duration_min", "companions"
    )
    companion_minutes = labelled.groupBy("tucaseid", "age", "companions").agg(
        F.sum("duration_min").alias("minutes")
    )

    normalized = F.transform("companions", lambda name: F.lower(F.trim(name)))
    companion_minutes = companion_minutes.withColumn(
        "names", F.array_distinct(F.filter(normalized, lambda name: name != ""))
    )
    names = F.when(F.size("names") > 0, F.col("names")).otherwise(F.array(F.lit(ALONE)))
    # Add a null sentinel companion for every respondent, so the same aggregation counts respondents per age group.
    companion = F.explode(F.array_append(names, F.lit(None).cast("string"))).alias(
        "companion"
    )
    totals = materialize(
        companion_minutes.select("tucaseid", "age", "minutes", companion)
        .groupBy("tucaseid", "age", "companion")
        .agg(F.sum("minutes").alias("minutes"))
        .groupBy("age", "companion")
        .agg(F.count("*").alias("respondents"), F.sum("minutes").alias("total_minutes"))
    )
    # One row for each of the three age groups, so it is safe to broadcast.
    age_counts = totals.where(F.col("companion").isNull()).select(
        "age", F.col("respondents").alias("asked")
    )
    companion_totals = totals.where(F.col("companion").isNotNull()).join(
        F.broadcast(age_counts), "age"
    )
    return companion_totals.withColumn(
        "mean_hours", F.col("total_minutes") / 60 / F.col("asked")
    ).drop("asked")


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the activity distribution of employed and unemployed respondents for each 15-minute slot."""
    return profile_by_quarter(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "diaries")
    )


def time_with_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time spent with each companion type for the young, active and elder age groups."""
    return companions_by_age(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "diaries")
    )
