"""Running sums, running maxima and lag/lead over ordered groups of any size.

A window function sorts an entire group in one task. To handle skew, hot groups are instead range-partitioned into
consecutive slices. The window runs on each slice independently, and a small table carries over the aggregate of the
preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daytally.operators.skew import HotKeys
from daytally.sources.scratch import materialize

_UNSLICED = -1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted within each group by `order`, which must have no ties.

    Each window method adds one column and returns the groups, so calls can be chained.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group `df` by the key columns of `hot_keys`."""
        if not hot_keys:
            return cls(
                hot_keys.by_key(df), hot_keys.keys, tuple(order_by), sliced=False
            )
        df = materialize(df)
        return cls._sliced(
            df.where(hot_keys.is_hot()),
            df.where(~hot_keys.is_hot()),
            hot_keys,
            order_by,
        )

    @classmethod
    def of_distinct(
        cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Like `of`, but deduplicate `df`, which should be cheap to scan. `order_by` must end with a non-null row id.

        Duplicates are adjacent in the sort that is needed anyway. Only hot keys are deduplicated before the sort.
        """
        if hot_keys:
            groups = cls._sliced(
                df.where(hot_keys.is_hot()).distinct(),
                df.where(~hot_keys.is_hot()),
                hot_keys,
                order_by,
            )
        else:
            groups = cls.of(df, hot_keys, order_by)
        row_id = F.col(order_by[-1])
        is_duplicate = row_id.eqNullSafe(
            F.lag(row_id).over(
                Window.partitionBy(*groups._partition).orderBy(*order_by)
            )
        )
        return replace(
            groups,
            _rows=groups._rows.withColumn("_copy", is_duplicate)
            .where("NOT _copy")
            .drop("_copy"),
        )

    @classmethod
    def _sliced(
        cls,
        hot_df: DataFrame,
        non_hot_df: DataFrame,
        hot_keys: HotKeys,
        order_by: Sequence[str],
    ) -> "OrderedGroups":
        partitioned = hot_df.repartitionByRange(
            hot_keys.pieces(sum(hot_keys.sizes.values())), *hot_keys.keys, *order_by
        )
        # Range bounds are sampled, so materialize the slice ids to keep them stable when they are reused.
        slices = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        df = non_hot_df.withColumn("_slice", F.lit(_UNSLICED)).unionByName(slices)
        return cls(
            hot_keys.by_key(df, "_slice"), hot_keys.keys, tuple(order_by), sliced=True
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, "_slice") if self.sliced else self.keys

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, _rows=self._rows.where(condition))

    def sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        return self._sum(name, value, backward=False)

    def sum_after(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the group's following rows, or 0 for the last row."""
        return self._sum(name, value, backward=True)

    def max_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the maximum `value` over the group's preceding rows, or null for the first row."""
        return self._scan(
            name,
            value,
            _over_preceding_rows(F.max),
            F.max(value),
            F.greatest,
            backward=False,
        )

    def previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value` (lag), or null for the first row."""
        return self._neighbor(name, value, backward=False)

    def following(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's `value` (lead), or null for the last row."""
        return self._neighbor(name, value, backward=True)

    def _sum(self, name: str, value: Column, backward: bool) -> "OrderedGroups":
        summed = self._scan(
            name,
            value,
            _over_preceding_rows(F.sum),
            F.sum(value),
            _add_ignoring_nulls,
            backward,
        )
        return replace(
            self, _rows=summed._rows.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
        )

    def _neighbor(self, name: str, value: Column, backward: bool) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = F.struct(value.alias("value"))
        boundary_value = (F.min_by if backward else F.max_by)(
            wrapped, F.struct(*self.order)
        )
        shifted = self._scan(
            name,
            wrapped,
            lambda column, window: F.lag(column).over(window),
            boundary_value,
            F.coalesce,
            backward,
        )
        return replace(self, _rows=shifted._rows.withColumn(name, F.col(name)["value"]))

    def _scan(
        self,
        name: str,
        value: Column,
        window_func: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine: Callable[[Column, Column], Column],
        backward: bool,
    ) -> "OrderedGroups":
        direction = F.desc if backward else F.asc
        partition_keys = self._partition
        row_window = Window.partitionBy(*partition_keys).orderBy(
            *map(direction, self.order)
        )
        df = self._rows.withColumn(name, window_func(value, row_window))
        if not self.sliced:
            return replace(self, _rows=df)

        # Each slice boundary splits at most one group, so the carry-over table has fewer rows than there are slices.
        slice_totals = (
            self._rows.where(F.col("_slice") != _UNSLICED)
            .groupBy(*partition_keys)
            .agg(slice_agg.alias("_total"))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(direction("_slice"))
        carry_over = slice_totals.select(
            F.struct(*partition_keys).alias("_piece"),
            window_func(F.col("_total"), slice_window).alias("_carried"),
        ).where(F.col("_carried").isNotNull())
        df = df.join(
            F.broadcast(materialize(carry_over)),
            F.struct(*partition_keys) == F.col("_piece"),
            "left",
        )
        df = df.withColumn(name, combine(F.col(name), F.col("_carried")))
        return replace(self, _rows=df.drop("_piece", "_carried"))


def _over_preceding_rows(
    aggregate: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count: str = "count"
) -> DataFrame:
    """Add the row counts `below` and `above` each distinct value within its key, and the key's `total`.

    These give exact ranks and percentiles while sorting only the distinct values.
    """
    histogram = materialize(histogram.withColumn("_everyone", F.lit(0)))
    groups = OrderedGroups.of(
        histogram, HotKeys.find(histogram, keys or ["_everyone"]), [value_column]
    )
    ranked = (
        groups.sum_before("below", F.col(count))
        .sum_after("above", F.col(count))
        .rows.drop("_everyone")
    )
    return ranked.withColumn("total", F.col("below") + F.col(count) + F.col("above"))
