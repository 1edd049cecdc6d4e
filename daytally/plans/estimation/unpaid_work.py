"""Estimate the monetary value of the population's unpaid work."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.respondents import is_employed, sex_label
from daytally.functions.wide import row_sum
from daytally.operators.ordered import rank_histogram
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

# Housework, care within and outside the household, shopping and volunteering.
UNPAID_CATEGORIES = ("t02", "t03", "t04", "t07", "t15")
PEER_GROUP_KEYS = ("tuyear", "sex", "peeduca")
MIN_EARNING_PEERS = 10


def value_unpaid_work(diaries: DataFrame) -> DataFrame:
    """Value weighted unpaid work hours per year and sex, at respondents' own wages and at the year's median wage.

    Missing wages are imputed with the peer group median (same year, sex and education) if the group has at least
    `MIN_EARNING_PEERS` earners, and with the year's median otherwise. Monetary values are null for years with no earners.
    """
    codes = [
        code
        for code in activity_columns(diaries.columns)
        if code.startswith(UNPAID_CATEGORIES)
    ]
    hours = (
        F.col("tufnwgtp") * row_sum([f"greatest({code}, 0L)" for code in codes]) / 60
    )
    is_earner = is_employed() & (F.col("trernwa") > 0) & (F.col("tehruslt") > 0)
    wage = F.when(is_earner, F.col("trernwa") / 100 / F.col("tehruslt"))
    respondents = diaries.where((F.col("tufnwgtp") > 0) & F.isnotnull("tuyear"))
    respondents = respondents.select(
        "tucaseid",
        "tuyear",
        sex_label(),
        "peeduca",
        wage.alias("wage"),
        hours.alias("hours"),
    )
    by_wage = (
        respondents.distinct()
        .groupBy(*PEER_GROUP_KEYS, "wage")
        .agg(F.count("*").alias("count"), F.sum("hours").alias("hours"))
    )
    by_wage = materialize(by_wage)

    has_wage = F.isnotnull("wage")
    peer_groups = by_wage.groupBy(*PEER_GROUP_KEYS).agg(
        F.sum("count").alias("respondents"),
        F.sum(F.when(has_wage, F.col("count")).otherwise(0)).alias("earners"),
        F.sum("hours").alias("hours"),
        F.sum(F.when(has_wage, F.col("hours") * F.col("wage")).otherwise(0)).alias(
            "earners_value"
        ),
        F.sum(F.when(has_wage, 0).otherwise(F.col("hours"))).alias("others_hours"),
    )
    peer_groups = peer_groups.join(
        _median_wage(by_wage, PEER_GROUP_KEYS, "peer_wage"),
        list(PEER_GROUP_KEYS),
        "left",
    )
    peer_groups = peer_groups.join(
        _median_wage(by_wage, ["tuyear"], "common_wage"), "tuyear", "left"
    )
    imputed_wage = F.coalesce(
        F.when(F.col("earners") >= MIN_EARNING_PEERS, F.col("peer_wage")), "common_wage"
    )
    return peer_groups.groupBy("tuyear", "sex").agg(
        F.sum("respondents").alias("respondents"),
        F.sum("earners").alias("earners"),
        F.sum("hours").alias("total_hours"),
        F.sum(F.col("earners_value") + F.col("others_hours") * imputed_wage).alias(
            "own_wage_value"
        ),
        (F.sum("hours") * F.max("common_wage")).alias("common_wage_value"),
    )


def _median_wage(by_wage: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    histogram = (
        by_wage.where(F.isnotnull("wage"))
        .groupBy(*keys, "wage")
        .agg(F.sum("count").alias("count"))
    )
    is_middle = 2 * F.greatest("below", "above") <= F.col("total")
    return (
        rank_histogram(histogram, keys, "wage")
        .where(is_middle)
        .groupBy(*keys)
        .agg(F.avg("wage").alias(output_col))
    )


def unpaid_work_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monetary value of housework, care, shopping and volunteering per year and sex."""
    return value_unpaid_work(read_table(spark, data_dir, "diaries"))
