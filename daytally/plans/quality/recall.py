"""Diary recall quality metrics. Drift in these metrics can be mistaken for a trend in time use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import MEALS, SLEEP, is_activity_code
from daytally.functions.clock import has_plausible_duration
from daytally.operators.skew import HotKeys
from daytally.sources.tables import read_table

# A day with fewer episodes than this was probably not recalled in full.
MIN_EPISODES_PER_DAY = 5
# Respondents tend to round estimated durations to multiples of this many minutes (heaping).
HEAPING_MINUTES = 30


def recall_indicators(episodes: DataFrame) -> DataFrame:
    """Compute episodes per day and the shares of days and episodes flagged for poor recall, by diary year.

    A day is assigned the year of its first episode, or a null year if no episode has a start time.
    """
    code = F.col("activity_code")
    flags = {
        "sleeps": code.startswith(SLEEP),
        "meals": code.startswith(MEALS),
        "uncoded": ~is_activity_code(code),
        "heaped": has_plausible_duration()
        & (F.col("duration_min") % HEAPING_MINUTES == 0),
    }
    flagged_episodes = episodes.withColumns(flags).select(
        "tucaseid", "episode_id", "started_at", *flags
    )
    days = (
        HotKeys.find(episodes, ["tucaseid"])
        .distinct(flagged_episodes)
        .groupBy("tucaseid")
        .agg(
            F.year(F.min("started_at")).alias("diary_year"),
            F.count("*").alias("episodes"),
            *[F.count_if(flag).alias(flag) for flag in flags],
        )
    )
    return days.groupBy("diary_year").agg(
        F.count("*").alias("respondents"),
        F.avg("episodes").alias("episodes_per_day"),
        (F.count_if(F.col("episodes") < MIN_EPISODES_PER_DAY) / F.count("*")).alias(
            "thin_day_share"
        ),
        (F.count_if(F.col("sleeps") == 0) / F.count("*")).alias("no_sleep_share"),
        (F.count_if(F.col("meals") == 0) / F.count("*")).alias("no_meal_share"),
        (F.sum("uncoded") / F.sum("episodes")).alias("uncoded_episode_share"),
        (F.sum("heaped") / F.sum("episodes")).alias("heaped_episode_share"),
    )


def recall_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly indicators of poor recall: few episodes, no sleep or meal, uncoded episodes, rounded durations."""
    return recall_indicators(read_table(spark, data_dir, "episodes"))
