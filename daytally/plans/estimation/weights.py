"""Weighted means of daily hours and their standard errors. Only respondents with positive weights are included."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import GROUP
from daytally.operators.summary import summarize_respondents
from daytally.sources.tables import read_table

WEIGHT_COLUMN = "tufnwgtp"
REPLICATES = 32
# The variance factor of successive difference replication.
VARIANCE_FACTOR = 4 / REPLICATES


def _weighted_respondents(diaries: DataFrame) -> DataFrame:
    return summarize_respondents(diaries.where(F.col(WEIGHT_COLUMN) > 0), WEIGHT_COLUMN)


def _weighted_mean(hours_col: str, weight: Column) -> Column:
    return F.try_divide(
        F.sum(weight * F.col(hours_col)),
        F.sum(F.when(F.col(hours_col).isNotNull(), weight)),
    )


def weighted_means(diaries: DataFrame) -> DataFrame:
    """Compute each group's weighted mean hours, total weight and Kish's effective sample size."""
    weight = F.col(WEIGHT_COLUMN)
    return (
        _weighted_respondents(diaries)
        .groupBy(*GROUP)
        .agg(
            F.count("*").alias("respondents"),
            F.sum(weight).alias("weight_total"),
            F.try_divide(F.pow(F.sum(weight), 2), F.sum(weight * weight)).alias(
                "effective_size"
            ),
            *[_weighted_mean(label, weight).alias(label) for label in CLASSES],
        )
    )


def compute_replicate_standard_errors(
    diaries: DataFrame, replicate_factors: DataFrame
) -> DataFrame:
    """Compute the weighted mean per group and class, with a standard error from the replicate means' deviations from it.

    Respondents without a complete array of positive replicate factors are excluded.
    """
    valid_factors = replicate_factors.where(
        (F.size("factors") == REPLICATES)
        & F.forall("factors", lambda factor: factor > 0)
    )
    # Replicate 0, with a factor of 1, is the full sample.
    replicates = F.posexplode(F.concat(F.array(F.lit(1.0)), "factors")).alias(
        "replicate", "factor"
    )
    replicated = (
        _weighted_respondents(diaries)
        .join(valid_factors, "tucaseid")
        .select(*GROUP, *CLASSES, WEIGHT_COLUMN, replicates)
    )
    class_aggregates = [
        F.struct(
            F.lit(label).alias("activity_class"),
            F.count(label).alias("respondents"),
            _weighted_mean(label, F.col(WEIGHT_COLUMN) * F.col("factor")).alias(
                "replicate_mean"
            ),
        )
        for label in CLASSES
    ]
    means = replicated.groupBy(*GROUP, "replicate").agg(
        F.array(*class_aggregates).alias("classes")
    )
    means = means.select(*GROUP, "replicate", F.inline("classes")).where(
        F.col("respondents") > 0
    )

    keys = [*GROUP, "activity_class", "respondents"]
    full_sample_mean = F.first("replicate_mean").over(
        Window.partitionBy(*keys).orderBy("replicate")
    )
    standard_error = F.sqrt(
        VARIANCE_FACTOR * F.sum(F.pow(F.col("replicate_mean") - F.col("mean_hours"), 2))
    )
    return (
        means.withColumn("mean_hours", full_sample_mean)
        .groupBy(*keys, "mean_hours")
        .agg(F.when(F.col("respondents") > 1, standard_error).alias("standard_error"))
    )


def weighted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population's daily hours per group using the survey weights in the diaries."""
    return weighted_means(read_table(spark, data_dir, "diaries"))


def replicate_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weighted group means with standard errors from the 32 replicate weights."""
    return compute_replicate_standard_errors(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "replicate_factors"),
    )
