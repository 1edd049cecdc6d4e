"""Row selection and filtering helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Partial aggregation means at most one row per key and task is shuffled, regardless of key skew.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return latest.select(
        [
            name if name in keys else F.col("_winner")[name].alias(name)
            for name in df.columns
        ]
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark would push a plain filter below the projection by inlining the column expressions, reparsing a line or
    summing hundreds of cells for every reference. Filtering through a generator prevents this.
    """
    return df.select(
        "*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_kept")
    ).drop("_kept")


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive, named `columns` in a generator so that downstream steps reuse them instead of recomputing."""
    return F.inline(F.array(F.struct(*columns)))
