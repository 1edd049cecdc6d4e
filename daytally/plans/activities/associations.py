"""Correlations and co-occurrence between activities within a diary day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.means import zero_within_tolerance
from daytally.operators.cells import column_name_at, positive_cells, to_sparse_days
from daytally.operators.column_stats import compute_column_stats
from daytally.operators.itemsets import frequent_itemsets
from daytally.operators.moments import sparse_cross_products
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

MIN_SUPPORT = Fraction(1, 20)


def collect_respondent_activities(diaries: DataFrame, codes: list[str]) -> DataFrame:
    """Return each respondent's activities as a sparse vector: ascending `positions` in `codes`, minutes as `values`."""
    days = to_sparse_days(diaries, codes).select(positive_cells().alias("done"))
    return days.select(
        F.col("done.position").alias("positions"), F.col("done.value").alias("values")
    )


def correlate_activities(diaries: DataFrame) -> DataFrame:
    """Return pairwise Pearson correlations of minutes for non-constant activities. Nulls and negatives count as 0."""
    codes = activity_columns(diaries.columns)
    days = materialize(collect_respondent_activities(diaries, codes))
    cells = days.select(
        F.inline(F.arrays_zip("positions", "values")).alias("position", "value")
    )
    stats = compute_column_stats(cells, days, codes)
    # At most one row per activity column.
    non_constant_stats = materialize(
        stats.where(F.col("min_value") < F.col("max_value")).select(
            "position",
            F.struct("column_name", "known_count", "mean_value", "variance").alias(
                "column"
            ),
        )
    )
    later_positions = F.explode(F.sequence(F.col("a") + 1, F.lit(len(codes))))
    pairs = (
        non_constant_stats.toDF("a", "first")
        .withColumn("b", later_positions)
        .join(F.broadcast(non_constant_stats.toDF("b", "second")), "b")
        .join(sparse_cross_products(days, len(codes)), ["a", "b"], "left")
        .fillna(0, ["together", "products"])
    )
    n = F.col("first.known_count")
    covariance = (
        F.col("products") - n * F.col("first.mean_value") * F.col("second.mean_value")
    ) / (n - 1)
    return pairs.select(
        F.col("first.column_name").alias("code_a"),
        F.col("second.column_name").alias("code_b"),
        F.col("together").alias("both_days"),
        zero_within_tolerance(
            covariance / F.sqrt(F.col("first.variance") * F.col("second.variance"))
        ).alias("correlation"),
    )


def find_frequent_itemsets(
    diaries: DataFrame, min_support: Fraction = MIN_SUPPORT
) -> DataFrame:
    """Return the activity sets of any size reported by at least a `min_support` fraction of respondents."""
    codes = activity_columns(diaries.columns)
    baskets = materialize(
        collect_respondent_activities(diaries, codes).select(
            F.col("positions").alias("items")
        )
    )
    num_respondents = baskets.count()
    itemsets = frequent_itemsets(
        baskets, len(codes), min_count=max(1, math.ceil(num_respondents * min_support))
    )
    return itemsets.select(
        F.array_join(
            F.transform("items", lambda position: column_name_at(codes, position)), ","
        ).alias("activity_set"),
        F.size("items").alias("set_size"),
        F.col("count").alias("respondents"),
        F.try_divide("count", F.lit(num_respondents)).alias("support"),
    )


def activity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between activity durations in the diaries table."""
    return correlate_activities(read_table(spark, data_dir, "diaries"))


def frequent_activity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all activity combinations that at least 5% of respondents report within a single day."""
    return find_frequent_itemsets(read_table(spark, data_dir, "diaries"))
