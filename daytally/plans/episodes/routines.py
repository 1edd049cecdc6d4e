"""Episode-level reports on sleep schedules, work locations and leisure fragmentation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import PAID_WORK, SLEEP, is_in_class
from daytally.functions.clock import (
    DAY_START_MINUTE,
    MINUTES_PER_DAY,
    has_plausible_duration,
    minute_of_diary_day,
)
from daytally.functions.means import share_within, zero_within_tolerance
from daytally.functions.respondents import (
    age_label,
    day_label,
    sex_label,
    working_label,
)
from daytally.operators.skew import HotKeys
from daytally.operators.summary import select_labor_force
from daytally.plans.episodes.timeline import merge_into_spells
from daytally.sources.tables import read_table

WORK_PLACES = ("home", "workplace")
# Longest gap (awake or unreported) allowed within a single sleep period.
MAX_WAKE_MINUTES = 60


def find_main_sleep_periods(episodes: DataFrame) -> DataFrame:
    """Return each respondent's longest sleep period, with `bedtime` and `waking` in minutes since 04:00.

    Ties go to the earlier period. Time wraps around, so sleep at the end of a diary day is merged with sleep at its
    start. Daytime sleep, such as a night worker's, also counts. Respondents who never slept or never woke are omitted.
    """
    is_valid_sleep = (
        F.col("activity_code").startswith(SLEEP)
        & F.isnotnull("started_at")
        & has_plausible_duration()
    )
    # Reduce to at most one row per respondent and minute of the day to keep the window partitions small.
    by_start = episodes.where(is_valid_sleep).groupBy(
        "tucaseid", minute_of_diary_day(F.col("started_at")).alias("minute")
    )
    # Repeat the day three times so that periods starting in the middle copy are not truncated at a day boundary.
    repeated = by_start.agg(F.max("duration_min").alias("length")).withColumn(
        "lap", F.explode(F.lit([-1, 0, 1]))
    )
    start = F.col("minute") + F.col("lap") * MINUTES_PER_DAY
    end = start + F.col("length")
    window = Window.partitionBy("tucaseid").orderBy(start)
    is_new_period = (
        start - F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
        > MAX_WAKE_MINUTES
    )
    sessionized = repeated.withColumn("was_up", is_new_period).withColumn(
        "sleep_no", F.count_if("was_up").over(window)
    )
    periods = sessionized.groupBy("tucaseid", "sleep_no").agg(
        F.min(start).alias("bedtime"), F.max(end).alias("waking")
    )
    longest = F.min(
        F.struct(F.col("bedtime") - F.col("waking"), "bedtime", "waking")
    ).alias("main")
    periods = periods.where(F.col("bedtime").between(0, MINUTES_PER_DAY - 1))
    return (
        periods.groupBy("tucaseid")
        .agg(longest)
        .select("tucaseid", "main.bedtime", "main.waking")
    )


def compute_mean_sleep_times(episodes: DataFrame, diaries: DataFrame) -> DataFrame:
    """Compute the mean wake time and bedtime of main sleep periods, as clock hours, by employment, age and day type.

    `respondents` counts everyone with episodes. `without_main_sleep` counts those excluded from both means.
    """
    respondent_sleep = (
        episodes.select("tucaseid")
        .distinct()
        .join(find_main_sleep_periods(episodes), "tucaseid", "left")
    )
    return (
        respondent_sleep.join(
            select_labor_force(diaries, working_label(), age_label(), day_label()),
            "tucaseid",
        )
        .groupBy("working", "age", "day")
        .agg(
            F.count("*").alias("respondents"),
            F.count_if(F.isnull("waking")).alias("without_main_sleep"),
            _mean_clock_hour("waking").alias("waking_hour"),
            _mean_clock_hour("bedtime").alias("bedtime_hour"),
        )
    )


def _mean_clock_hour(minutes_col: str) -> Column:
    """Return the circular mean hour in [0, 24), so 23:00 and 01:00 average to midnight. Null if the times cancel out."""
    angle = (F.col(minutes_col) + DAY_START_MINUTE) * (math.tau / MINUTES_PER_DAY)
    sine, cosine = (
        zero_within_tolerance(F.avg(trig_fn(angle))) for trig_fn in (F.sin, F.cos)
    )
    return F.when(
        (sine != 0) | (cosine != 0),
        F.pmod(F.atan2(sine, cosine) * (24 / math.tau), F.lit(24)),
    )


def summarize_leisure_spells(episodes: DataFrame, diaries: DataFrame) -> DataFrame:
    """Summarize the count and duration of continuous leisure spells by employment, sex and parenthood.

    Respondents with no leisure are excluded. `has_children` is null when the number of children is missing.
    """
    spells = merge_into_spells(
        episodes.where(is_in_class(F.col("activity_code"), "other"))
    )
    daily_stats = spells.groupBy("tucaseid").agg(
        F.count("*").alias("spells"),
        F.sum("spell_minutes").alias("minutes"),
        F.max("spell_minutes").alias("longest"),
    )
    respondents = select_labor_force(
        diaries,
        working_label(),
        sex_label(),
        (F.col("trchildnum") > 0).alias("has_children"),
    )
    return (
        daily_stats.join(respondents, "tucaseid")
        .groupBy("working", "sex", "has_children")
        .agg(
            F.count("*").alias("respondents"),
            F.avg("spells").alias("spells_per_day"),
            (F.sum("minutes") / F.sum("spells")).alias("spell_minutes"),
            F.avg("longest").alias("longest_spell_minutes"),
        )
    )


def summarize_work_by_place(episodes: DataFrame) -> DataFrame:
    """Return respondents, minutes and share of each year's paid work by place: home, workplace, elsewhere or unknown."""
    normalized = F.lower(F.trim("place"))
    place = (
        F.when(normalized.isin(*WORK_PLACES), normalized)
        .when(normalized != "", "elsewhere")
        .otherwise("unknown")
    )
    is_valid_work = (
        F.col("activity_code").startswith(PAID_WORK)
        & F.isnotnull("started_at")
        & has_plausible_duration()
    )
    work_episodes = episodes.where(is_valid_work).select(
        "tucaseid",
        "episode_id",
        F.year("started_at").alias("diary_year"),
        place.alias("place"),
        "duration_min",
    )
    totals = (
        HotKeys.find(episodes, ["tucaseid"])
        .distinct(work_episodes)
        .groupBy("diary_year", "place")
        .agg(
            F.count_distinct("tucaseid").alias("respondents"),
            F.sum("duration_min").alias("total_minutes"),
        )
    )
    return totals.withColumn("share", share_within("total_minutes", "diary_year"))


def sleep_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean wake times and bedtimes by employment, age and day type."""
    return compute_mean_sleep_times(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "diaries")
    )


def leisure_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of leisure spells for men and women with and without children."""
    return summarize_leisure_spells(
        read_table(spark, data_dir, "episodes"), read_table(spark, data_dir, "diaries")
    )


def work_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid work done at home, at the workplace and elsewhere, by year."""
    return summarize_work_by_place(read_table(spark, data_dir, "episodes"))
