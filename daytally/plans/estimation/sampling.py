"""Stratified sampling of respondents and bootstrap confidence intervals. Both are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.draws import uniform
from daytally.functions.respondents import GROUP, group_labels
from daytally.operators.resampling import compute_bootstrap_means
from daytally.operators.summary import (
    unpivot_non_null_class_hours,
    select_labor_force,
    summarize_respondents,
)
from daytally.sources.tables import read_table

SEED = 1
SAMPLE_ONE_IN = 10
# Split the random keys into this many range buckets so that no task has to rank an entire group.
SAMPLING_BUCKETS = 4096
RESAMPLES = 500
INTERVAL_QUANTILES = (0.025, 0.975)


def draw_stratified(
    diaries: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Sample exactly `ceil(group_size / one_in)` respondents per group, taking those with the lowest random keys.

    `expansion` is the sampling weight: the number of group members each sampled respondent represents.
    """
    respondents = select_labor_force(diaries, *group_labels()).withColumn(
        "lot", uniform(seed, "tucaseid")
    )
    respondents = respondents.withColumn(
        "band", F.floor(F.col("lot") * SAMPLING_BUCKETS)
    )
    group_window = Window.partitionBy(*GROUP)
    # At most twelve groups times `SAMPLING_BUCKETS` rows.
    bucket_quotas = (
        respondents.groupBy(*GROUP, "band")
        .count()
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn("wanted", F.ceil(F.col("group_size") / one_in))
        .withColumn(
            "places_left",
            F.col("wanted")
            - F.sum("count").over(group_window.orderBy("band"))
            + F.col("count"),
        )
        .where(F.col("places_left") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*GROUP, "band").orderBy("lot", "tucaseid")
    )
    candidates = respondents.join(
        F.broadcast(bucket_quotas), [*GROUP, "band"]
    ).withColumn("place", rank_in_bucket)
    return candidates.where(F.col("place") <= F.col("places_left")).select(
        "tucaseid",
        *GROUP,
        "group_size",
        (F.col("group_size") / F.col("wanted")).alias("expansion")
    )


def bootstrap_means(
    diaries: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute mean hours per group and class, with a percentile interval from `resamples` bootstrap means."""
    class_hours = unpivot_non_null_class_hours(summarize_respondents(diaries))
    keys = [*GROUP, "activity_class"]
    means = compute_bootstrap_means(
        class_hours.groupBy(*keys, F.col("hours").alias("value")).count(),
        keys,
        resamples,
        seed,
    )
    low, high = (
        F.percentile("resampled_mean", quantile) for quantile in INTERVAL_QUANTILES
    )
    return means.groupBy(*keys).agg(
        F.max("count").alias("respondents"),
        F.max("mean").alias("mean_hours"),
        low.alias("low_hours"),
        high.alias("high_hours"),
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% sample of respondents, stratified by employment, sex and age."""
    return draw_stratified(read_table(spark, data_dir, "diaries"))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the report's means by resampling respondents."""
    return bootstrap_means(read_table(spark, data_dir, "diaries"))
