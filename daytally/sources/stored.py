"""Versioned Parquet tables that stay readable when a write is interrupted.

Every update writes new files under `data/` and then commits a numbered manifest of the table's data directories.
Until that commit, readers see the previous version. Nothing is overwritten or deleted, so cleaning up
`superseded_paths` is left to the owner's retention policy. A table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.operators.rows import get_latest_records
from daytally.sources.folders import Folder


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 represents a table that has never been written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch_id: int | None = None


class SnapshotTable:
    """A table that is fully replaced on each write. With a `schema`, it reads as empty before the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._declared_schema = schema

    def version(self) -> TableVersion:
        number = self._last_number()
        return (
            TableVersion(
                **json.loads(self._folder.read_text(f"versions/{number}.json"))
            )
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return not self._lacks(1)

    def has_batch(self, batch_id: int) -> bool:
        """Check whether a micro-batch is already committed, as it may be when a stream replays it after a restart."""
        last_batch_id = self.version().batch_id
        return last_batch_id is not None and last_batch_id >= batch_id

    def live_paths(self) -> list[str]:
        return self._paths(self.version().folders)

    def superseded_paths(self) -> list[str]:
        """Return the unreferenced directories left by earlier versions and interrupted writes."""
        folders = {f"data/{name}" for name in self._folder.names("data/*")}
        live_folders = self.version().folders
        return self._paths(
            sorted(folders.difference(live_folders, map(dirname, live_folders)))
        )

    def read(self) -> DataFrame:
        return self._read(self.version())

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        base_version = self.version()
        self._publish(base_version, [self._write(df)], df, batch_id)

    def _lacks(self, number: int) -> bool:
        return not self._folder.holds(f"versions/{number}.json")

    def _last_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the many manifests of a long-running stream.
        """
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=self._lacks)

    def _read(self, version: TableVersion) -> DataFrame:
        if version.schema is None and self._declared_schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        schema = (
            StructType.fromJson(version.schema)
            if version.schema
            else StructType.fromDDL(self._declared_schema)
        )
        if version.folders:
            return self._scan(version.folders, schema)
        return self._spark.range(0).select(
            [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*self._paths(folders))

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._folder.path}/{folder}" for folder in folders]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self._folder.path}/{folder}")
        return folder

    def _publish(
        self,
        base_version: TableVersion,
        folders: list[str],
        df: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        last_batch_id = base_version.batch_id if batch_id is None else batch_id
        new_version = TableVersion(
            base_version.number + 1, folders, df.schema.jsonValue(), last_batch_id
        )
        self._folder.publish_text(
            f"versions/{new_version.number}.json", json.dumps(vars(new_version))
        )


class YearPartitionedTable(SnapshotTable):
    """A table partitioned by a non-null year column. Filters on the year benefit from partition pruning."""

    def __init__(self, spark: SparkSession, path: str, year_column: str):
        super().__init__(spark, path)
        self._year_column = year_column

    def years(self) -> list[int]:
        return sorted(map(self._year_of, self.version().folders))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        base_version = self.version()
        self._publish(base_version, self._write_years(df), df, batch_id)

    def replace_years(self, df: DataFrame, cleared: Iterable[int] = ()) -> None:
        """Replace the year partitions present in `df`, drop any other years in `cleared` and keep the rest."""
        base_version = self.version()
        new_folders = self._write_years(df)
        replaced_years = {*cleared, *map(self._year_of, new_folders)}
        retained_folders = [
            folder
            for folder in base_version.folders
            if self._year_of(folder) not in replaced_years
        ]
        self._publish(base_version, retained_folders + new_folders, df)

    def _write_years(self, df: DataFrame) -> list[str]:
        parent = self._write(df, self._year_column)
        return [
            f"{parent}/{name}"
            for name in self._folder.names(f"{parent}/{self._year_column}=*")
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        scans = [
            self._spark.read.schema(schema)
            .option("basePath", f"{self._folder.path}/{parent}")
            .parquet(
                *self._paths(folder for folder in folders if dirname(folder) == parent)
            )
            for parent in sorted(set(map(dirname, folders)))
        ]
        return reduce(DataFrame.unionByName, scans)

    @staticmethod
    def _year_of(folder: str) -> int:
        return int(basename(folder).partition("=")[2])


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one current row per numeric key: the row that ranks highest by `order_by`.

    A merge writes only its own batch, and reads deduplicate by key, so merges are idempotent and order-independent.
    Once `MAX_BATCHES` have accumulated, the next merge compacts the recent ones. Compaction skips an older directory
    while it is much larger than all newer ones combined, so small batches never rewrite a large table.
    """

    MAX_BATCHES = 16
    KEY_RANGES = 64

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order_by: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._order = list(order_by)

    def read(self) -> DataFrame:
        version = self.version()
        return self._current(self._read(version), version)

    def rows_for(self, wanted: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `wanted`. Files are sorted by key, so the scan skips most data."""
        version, key = self.version(), F.col(self._key)
        candidates = self._read(version).where(self._near_keys_of(wanted))
        return self._current(
            candidates.join(wanted.select(key).distinct(), self._key, "left_semi"),
            version,
        )

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        base_version = self.version()
        retained_folders = base_version.folders
        if len(retained_folders) >= self.MAX_BATCHES:
            sizes = list(map(self._folder.size, retained_folders))
            compact_from = len(retained_folders) - 1
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            batch_df = batch_df.unionByName(
                self._scan(
                    retained_folders[compact_from:],
                    StructType.fromJson(base_version.schema),
                )
            )
            retained_folders = retained_folders[:compact_from]
        latest_df = get_latest_records(
            batch_df, [self._key], self._order
        ).sortWithinPartitions(self._key)
        self._publish(
            base_version,
            [*retained_folders, self._write(latest_df)],
            latest_df,
            batch_id,
        )

    def _near_keys_of(self, wanted: DataFrame) -> Column:
        """Build a pushdown filter covering the `wanted` keys in up to `KEY_RANGES` ranges, split at the widest gaps."""
        key = F.col(self._key)
        min_key, max_key = wanted.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return F.lit(False)
        bucket = F.floor(
            (key.cast("double") - min_key)
            / float(max_key - min_key + 1)
            * self.KEY_RANGES**2
        )
        buckets = sorted(
            wanted.groupBy(bucket)
            .agg(F.min(key).alias("low"), F.max(key).alias("high"))
            .collect()
        )
        indices_by_gap = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
        )
        boundaries = sorted([0, *indices_by_gap[: self.KEY_RANGES - 1], len(buckets)])
        return reduce(
            or_,
            [
                key.between(buckets[start].low, buckets[end - 1].high)
                for start, end in pairwise(boundaries)
            ],
        )

    def _current(self, df: DataFrame, version: TableVersion) -> DataFrame:
        return (
            get_latest_records(df, [self._key], self._order)
            if len(version.folders) > 1
            else df
        )
