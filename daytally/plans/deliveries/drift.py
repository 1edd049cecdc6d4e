"""Detect drift between each delivery and all earlier ones with the two-sample Kolmogorov-Smirnov (KS) test."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.operators.csv_rows import summarize_lines
from daytally.operators.ordered import rank_histogram
from daytally.operators.skew import lookup_join
from daytally.operators.summary import unpivot_non_null_class_hours
from daytally.sources.scratch import materialize
from daytally.sources.tables import diary_columns, read_table, spread

# The test's critical value at a significance level of 1%.
KS_CRITICAL_VALUE = 1.63
SAMPLE_KEYS = ("file_name", "activity_class")


def detect_delivery_drift(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the exact KS `distance`, on whole minutes, between each file and all earlier files, per class.

    The empirical CDFs differ most at or just below one of the file's own values, so only those points are evaluated.
    """
    minutes = F.col("hours") * 60
    # Converting minutes to hours and back can fall just short of a whole number due to floating-point error.
    is_whole = F.abs(minutes - F.rint(minutes)) <= 1e-15 * F.abs(minutes)
    whole_minutes = (
        F.when(is_whole, F.rint(minutes)).otherwise(F.floor(minutes)).alias("minutes")
    )
    histogram = unpivot_non_null_class_hours(
        summarize_lines(spread(lines), columns, "file_name")
    )
    histogram = rank_histogram(
        histogram.groupBy(*SAMPLE_KEYS, whole_minutes).count(), SAMPLE_KEYS, "minutes"
    )

    arrivals = lines.groupBy("file_name").agg(F.min("received_at").alias("arrived"))
    arrival_ranks = rank_histogram(arrivals.groupBy("arrived").count(), [], "arrived")
    arrival_ranks = arrivals.join(arrival_ranks, "arrived").select(
        "file_name", F.col("below").alias("turn")
    )
    counts = _with_earlier_counts(
        materialize(lookup_join(histogram, arrival_ranks, ["file_name"]))
    )

    n, m = F.col("file_rows"), F.col("earlier_rows")
    cdf_diff_below = F.col("below") / n - F.try_divide("earlier_below", m)
    cdf_diff_at = (F.col("below") + F.col("count")) / n - F.try_divide(
        "earlier_through", m
    )
    distances = counts.groupBy(*SAMPLE_KEYS, n, m).agg(
        F.max(F.greatest(F.abs(cdf_diff_below), F.abs(cdf_diff_at))).alias("distance")
    )
    has_drifted = F.when(
        m > 0, F.col("distance") > KS_CRITICAL_VALUE * F.sqrt(1 / n + 1 / m)
    ).otherwise(False)
    return distances.withColumn("drifted", has_drifted)


def _with_earlier_counts(histogram: DataFrame) -> DataFrame:
    """For each value in a file, add row counts over all earlier files: in total, below it, and at or below it.

    To avoid joining files pairwise, arrival ranks are recursively bisected, and the second half of each span reads
    the pooled histogram of the first half. Each earlier file falls in exactly one such first half.
    """
    num_levels = max(1, (histogram.agg(F.max("turn")).first()[0] or 0).bit_length())
    spans = histogram.withColumn(
        "level", F.explode(F.lit(list(range(num_levels))))
    ).withColumns(
        {
            "span": F.expr("shiftright(turn, level + 1)"),
            "is_second": F.expr("bit_get(turn, level)"),
        }
    )
    keys = ["activity_class", "level", "span"]
    is_second_half = F.col("is_second")
    pooled = spans.groupBy(*keys, "minutes").agg(
        F.sum((1 - is_second_half) * F.col("count")).alias("pooled_at")
    )
    pooled = pooled.withColumns(
        {
            "pooled_rows": F.sum("pooled_at").over(Window.partitionBy(*keys)),
            "pooled_through": F.sum("pooled_at").over(
                Window.partitionBy(*keys).orderBy("minutes")
            ),
        }
    ).withColumn("pooled_below", F.col("pooled_through") - F.col("pooled_at"))
    suffixes = ("rows", "through", "below")
    sum_exprs = [
        F.sum(is_second_half * F.col(f"pooled_{suffix}")).alias(f"earlier_{suffix}")
        for suffix in suffixes
    ]
    group_cols = [
        *SAMPLE_KEYS,
        "minutes",
        "below",
        "count",
        F.col("total").alias("file_rows"),
    ]
    return spans.join(pooled, [*keys, "minutes"]).groupBy(*group_cols).agg(*sum_exprs)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose distribution of needs, work or leisure time has drifted from earlier deliveries."""
    return detect_delivery_drift(
        read_table(spark, data_dir, "diary_lines"), diary_columns(spark, data_dir)
    )
