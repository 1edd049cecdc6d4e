"""Joins and deduplication for data with heavily skewed keys."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.wide import quoted
from daytally.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, TASK_ROWS
from daytally.sources.scratch import materialize

# The expected number of sampled rows for a key exactly at the row limit.
SAMPLED_ROWS_AT_LIMIT = 200
# Any further keys each hold less than 0.01% of the rows, which hash partitioning balances on its own.
MAX_HOT_KEYS = 10_000
MAX_PIECES = 20_000

_ROW_HASH = "_row_hash"


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, with estimated row counts for each key and for the whole table.

    The estimates affect only the query plan. Results are the same whichever keys are classified as hot.
    """

    keys: tuple[str, ...]
    fingerprint_sql: str
    sizes: dict[int, float]
    max_rows: int
    table_rows: float

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a small sample of the key columns. `df` should be cheap to read, like a plain scan."""
        max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
        fraction = min(
            1.0, SAMPLED_ROWS_AT_LIMIT / min(max_rows, TASK_ROWS.of(df.sparkSession))
        )
        keys_df = df.select(*keys)
        typed_keys = [
            f"try_cast({quoted(key.name)} AS {key.dataType.simpleString()})"
            for key in keys_df.schema
        ]
        fingerprint_sql = f"xxhash64({', '.join(typed_keys)})"
        # Fingerprints are never null, so the rollup's null key is the grand total of the sample.
        counts = (
            keys_df.sample(fraction, seed=0)
            .selectExpr(f"{fingerprint_sql} AS key")
            .rollup("key")
            .count()
        )
        hot_counts = counts.where(
            F.isnull("key") | (F.col("count") > max_rows * fraction)
        )
        sizes = {
            key: count / fraction
            for key, count in hot_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1)
        }
        table_rows = sizes.pop(None, 0)
        return cls(tuple(keys), fingerprint_sql, sizes, max_rows, table_rows)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def is_hot(self) -> Column:
        return F.expr(
            f"{self.fingerprint_sql} IN ({', '.join(f'{key}L' for key in self.sizes)})"
        )

    def pieces(self, row_count: float) -> int:
        """Return the number of partitions for `row_count` rows that keeps each well below the row limit."""
        return min(MAX_PIECES, math.ceil(4 * row_count / self.max_rows))

    def by_key(self, df: DataFrame, *also: str) -> DataFrame:
        """Repartition `df` by the keys and `also`, choosing the partition count from the estimated row count.

        By default, Spark sizes partitions by compressed bytes. Narrow rows use many times that much memory in a sort
        or aggregation, and each subsequent operation on the key buffers them again in the same task.
        """
        spark = df.sparkSession
        num_partitions = math.ceil(self.table_rows / TASK_ROWS.of(spark))
        if num_partitions <= 1:
            return df.repartition(*self.keys, *also)
        return df.repartition(
            max(num_partitions, spark.sparkContext.defaultParallelism),
            *self.keys,
            *also,
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, partitioning it for subsequent per-key operations.

        Without hot keys, one shuffle by key serves both this step and downstream joins, windows and aggregations on
        the key. Rows with hot keys are deduplicated recursively, keyed by a hash of all columns. A hash that is still
        hot indicates a row with too many duplicates for one task, so those are deduplicated map-side.
        """
        if not self:
            return self.by_key(df).distinct()
        non_hot_df = self.by_key(df.where(~self.is_hot())).distinct()
        hot_df = df.where(self.is_hot())
        if self.keys == (_ROW_HASH,):
            return non_hot_df.union(hot_df.distinct())
        hashed = hot_df.withColumn(_ROW_HASH, F.xxhash64("*"))
        return non_hot_df.union(
            HotKeys.find(hashed, [_ROW_HASH]).distinct(hashed).drop(_ROW_HASH)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        also: Column | None = None,
    ) -> DataFrame:
        """Run an inner, left, semi or anti join on the keys, salting hot keys to spread them across tasks.

        `lookup_df` should have few rows per key, and `also` is an additional join condition. The salt is a hash of the
        row and its partition id, so it also spreads exact duplicates and is reproducible on task retry.
        """
        if not self:
            return _join(df, lookup_df, self.keys, how, also)
        num_salts = (
            F.when(self.is_hot(), self.pieces(max(self.sizes.values())))
            .otherwise(1)
            .cast("bigint")
        )
        salted = df.withColumn(
            "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
        )
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # A shuffle join inherits its partition count from the lookup side. A broadcast join does not shuffle `df`.
        return _join(
            salted, self.by_key(replicated, "_salt"), [*self.keys, "_salt"], how, also
        ).drop("_salt")


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on the non-null `id_column`, no matter how late duplicates arrive.

    Spark's streaming deduplication shuffles all duplicates of a row to one task with no map-side combine. Deduplicating
    each Arrow batch first reduces a large burst of duplicates by a factor of about 10,000.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its size in bytes. It is usually small but may grow with the data."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        df = materialize(df)
        return cls(
            df, df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )

    def __bool__(self) -> bool:
        return self.size > 0

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        also: Column | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table on `keys` and the additional condition `also`.

        A table within the size limit is broadcast to avoid shuffling `df`. A larger one uses a salted sort-merge join,
        with neither side broadcast regardless of Spark's size estimate. Spark greatly underestimates a few columns
        packed from a wide table, and would collect millions of such rows on the driver.
        """
        if self.size <= MAX_BROADCAST_BYTES.of(df.sparkSession):
            return _join(df, F.broadcast(self.table), keys, how, also)
        return HotKeys.find(df, keys).join(df, self.table.hint("merge"), how, also)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `Lookup.join` for a lookup table that is joined only once."""
    return Lookup.of(lookup_df).join(df, keys, how)


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None,
) -> DataFrame:
    if also is None:
        return left_df.join(right_df, list(keys), how)
    right_keys = {key: f"_their_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), [*key_conditions, also], how
    ).drop(*right_keys.values())
