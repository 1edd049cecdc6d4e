"""Single-pass statistics for hundreds of sparse columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.cells import explode_column_positions


def compute_column_stats(
    cells_df: DataFrame,
    rows_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, min, max, mean and sample variance of each column's non-null values, grouped by `by`.

    `cells_df` contains the nonzero cells. Zero counts are derived from the row count of `rows_df`, and the zeros are
    pooled in as a second sample with mean and variance 0.
    """
    value = F.col("value").cast("double")
    nonzero_stats_df = cells_df.groupBy(*by, "position").agg(
        F.count(value).alias("nonzero_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(value < 0).alias("negative_count"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.sum(value).alias("total"),
        F.var_pop(value).alias("nonzero_variance"),
    )
    row_counts_df = (
        rows_df.groupBy(*by)
        .count()
        .select(*by, "count", explode_column_positions(columns, "column_name"))
    )
    stats_df = row_counts_df.join(nonzero_stats_df, [*by, "position"], "left").fillna(
        0,
        ["nonzero_count", "null_count", "negative_count", "total", "nonzero_variance"],
    )

    non_null_count = F.col("count") - F.col("null_count")
    nonzero_count = F.col("nonzero_count")
    zero_count = non_null_count - nonzero_count
    zero_if_present = F.when(zero_count > 0, 0.0)
    between_sum_of_squares = F.when(
        nonzero_count > 0,
        F.pow("total", 2) / nonzero_count * zero_count / non_null_count,
    ).otherwise(0.0)
    sum_of_squares = nonzero_count * F.col("nonzero_variance") + between_sum_of_squares
    return stats_df.select(
        *by,
        "position",
        "column_name",
        non_null_count.alias("known_count"),
        "null_count",
        zero_count.alias("zero_count"),
        "negative_count",
        F.least("lowest", zero_if_present).alias("min_value"),
        F.greatest("highest", zero_if_present).alias("max_value"),
        F.try_divide("total", non_null_count).alias("mean_value"),
        F.when(non_null_count > 1, sum_of_squares / (non_null_count - 1)).alias(
            "variance"
        ),
    )
