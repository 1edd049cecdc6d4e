"""Episode duration outliers and quantiles by activity. Codes are compared without normalization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.clock import has_plausible_duration
from daytally.operators.ordered import rank_histogram
from daytally.operators.skew import lookup_join
from daytally.sources.tables import read_table

OUTLIER_PERCENTILE = 99
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _count_durations(episodes: DataFrame) -> DataFrame:
    deduplicated = episodes.select(
        "episode_id", "activity_code", "duration_min"
    ).distinct()
    return deduplicated.groupBy("activity_code", "duration_min").count()


def find_long_episodes(
    episodes: DataFrame, percentile: int = OUTLIER_PERCENTILE
) -> DataFrame:
    """Return episodes above the exact duration `percentile` for their code, each with a count of longer episodes.

    Ranks are computed from each code's duration histogram, so frequent codes do not cause skew.
    """
    join_keys = ["activity_code", "duration_min"]
    valid_episodes = episodes.where(
        F.col("activity_code").isNotNull() & (F.col("duration_min") > 0)
    )
    ranked = rank_histogram(
        _count_durations(valid_episodes), ["activity_code"], "duration_min"
    )
    within_threshold = 100 * F.col("below") < percentile * F.col("total")
    thresholds = (
        ranked.where(within_threshold)
        .groupBy("activity_code")
        .agg(F.max("duration_min").alias("limit_min"))
    )
    upper_tail = ranked.where(~within_threshold).select(
        *join_keys, F.col("above").alias("longer_episodes")
    )
    upper_tail = lookup_join(upper_tail, thresholds, ["activity_code"])
    outliers = lookup_join(
        valid_episodes.select("episode_id", "tucaseid", *join_keys),
        upper_tail,
        join_keys,
    )
    return outliers.select(
        "episode_id", "tucaseid", *join_keys, "limit_min", "longer_episodes"
    ).distinct()


def duration_quantiles(episodes: DataFrame) -> DataFrame:
    """Compute the `QUANTILES` of each code's plausible durations, without interpolation.

    Plausible durations have at most 1440 distinct values, so a histogram is as compact as a quantile sketch, faster
    to build, and exact.
    """
    histogram = _count_durations(
        episodes.where(F.col("activity_code").isNotNull() & has_plausible_duration())
    )
    window = Window.partitionBy("activity_code")
    cumulative_share = F.sum("count").over(window.orderBy("duration_min")) / F.sum(
        "count"
    ).over(window)
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= q, F.col("duration_min"))).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        histogram.withColumn("reached", cumulative_share)
        .groupBy("activity_code")
        .agg(F.sum("count").alias("episode_count"), *quantile_exprs)
    )


def episode_length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes that are unusually long for their activity."""
    return find_long_episodes(read_table(spark, data_dir, "episodes"))


def approx_episode_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute episode duration percentiles for each activity."""
    return duration_quantiles(read_table(spark, data_dir, "episodes"))
