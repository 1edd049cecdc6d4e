"""Sparse cell representation of the wide table.

A diary day uses about 14 of the 431 activities. Dropping zeros in the scan stage leaves a thirtieth of the cells to
aggregate, with a query plan whose size doesn't depend on the number of columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.wide import array_of, constant_array, quoted


def unpivot_nonzero_cells(
    diaries_df: DataFrame, columns: Sequence[str], *keep_columns: Column | str
) -> DataFrame:
    """Return `keep_columns`, `position` in `columns` and `value` for each nonzero cell. Null cells are included."""
    return unpack_cells(
        diaries_df.select(*keep_columns, array_of(columns).alias("cells"))
    )


def unpack_cells(packed_df: DataFrame) -> DataFrame:
    """Unpivot like `unpivot_nonzero_cells`, for rows whose values are already in the `cells` array."""
    other_columns = [name for name in packed_df.columns if name != "cells"]
    # The outer variant keeps Spark from building the array a second time just to check that it isn't empty.
    cells_df = packed_df.select(
        *other_columns, F.posexplode_outer("cells").alias("position", "value")
    )
    return cells_df.where(~F.col("value").eqNullSafe(0))


def to_sparse_days(
    diaries_df: DataFrame, columns: Sequence[str], *keep_columns: Column | str
) -> DataFrame:
    """Return distinct rows of `tucaseid`, `keep_columns` and a `cells` array of nonzero cells sorted by position.

    Null cells are included. Days are packed and deduplicated within each task before the shuffle, regardless of how
    many duplicates there are.
    """
    # Per-column conditions use codegen, whereas a lambda over the array would be interpreted for every cell.
    positions_sql = ", ".join(
        f"if({quoted(name)} = 0, -1, {position})"
        for position, name in enumerate(columns)
    )
    positions = _downcast_positions(
        F.array_remove(F.expr(f"array({positions_sql})"), -1), columns
    ).alias("position")
    values = F.array_remove(array_of(columns), 0).alias("value")
    return zip_cells(
        diaries_df.select("tucaseid", *keep_columns, positions, values).distinct()
    )


def unzip_cells(days_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `cells` with flat `position` and `value` arrays, which take far fewer bytes in a shuffle or sort."""
    arrays = {
        "position": _downcast_positions(F.col("cells.position"), columns),
        "value": F.col("cells.value"),
    }
    return days_df.withColumns(arrays).drop("cells")


def zip_cells(days_df: DataFrame) -> DataFrame:
    """Zip the `position` and `value` arrays back into `cells`. Inverse of `unzip_cells`."""
    cells = F.arrays_zip(
        F.col("position").cast("array<int>").alias("position"), "value"
    )
    return days_df.withColumn("cells", cells).drop("position", "value")


def _downcast_positions(positions: Column, columns: Sequence[str]) -> Column:
    return positions.cast("array<smallint>") if len(columns) <= 2**15 else positions


def to_wide_days(days_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand the `cells` array into `columns`, filling gaps with zeros. Inverse of `to_sparse_days`."""
    # Coerce 0 to the value type before repeating it. Otherwise Spark casts every repeated element.
    zero = F.coalesce(F.lit(0), F.get("cells", 0)["value"])

    def build_zero_padding(position: Column, index: Column) -> Column:
        return F.array_repeat(
            zero,
            position - F.coalesce(F.get("cells", index - 1)["position"], F.lit(-1)) - 1,
        )

    def pad_cell(cell: Column, index: Column) -> Column:
        return F.array(
            build_zero_padding(cell["position"], index), F.array(cell["value"])
        )

    trailing_zeros = build_zero_padding(F.lit(len(columns)), F.size("cells"))
    dense_values = F.flatten(
        F.array_append(F.flatten(F.transform("cells", pad_cell)), trailing_zeros)
    )
    other_columns = [quoted(name) for name in days_df.columns if name != "cells"]
    value_exprs = [
        f"cells[{position}] AS {quoted(name)}" for position, name in enumerate(columns)
    ]
    return days_df.withColumn("cells", dense_values).selectExpr(
        *other_columns, *value_exprs
    )


def explode_cells(days_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `to_sparse_days` output into one row per cell, with `keep_columns`, `position` and `value`."""
    return days_df.select(*keep_columns, F.inline_outer("cells")).where(
        F.col("position").isNotNull()
    )


def positive_cells() -> Column:
    """Filter a sparse day's `cells` to those with more than 0 minutes."""
    return F.filter("cells", lambda cell: cell["value"] > 0)


def respondent_count(diaries_df: DataFrame) -> Column:
    """Return the distinct respondent count as a scalar subquery that reads only the id column."""
    return diaries_df.agg(F.count_distinct("tucaseid")).scalar()


def column_name_at(columns: Sequence[str], position: Column) -> Column:
    """Return the name of the column at `position`."""
    return constant_array(columns, "string")[position]


def explode_column_positions(columns: Sequence[str], name_column: str) -> Column:
    """Generate one (`position`, `name_column`) row for each of `columns`."""
    return F.posexplode(constant_array(columns, "string")).alias(
        "position", name_column
    )


def build_column_lookup(
    spark: SparkSession, columns: Sequence[str], name_column: str
) -> DataFrame:
    """Build a lookup table from `explode_column_positions`, so that all-zero columns also get a row."""
    return spark.range(1, numPartitions=1).select(
        explode_column_positions(columns, name_column)
    )
