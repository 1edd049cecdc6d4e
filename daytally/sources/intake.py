"""Incremental ingestion: track the input files a job has processed, so that its next run reads only new ones."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.sources.folders import Folder
from daytally.sources.tables import read_table, table_path


@dataclass(frozen=True)
class InputFile:
    """Input file metadata. `uri` matches Spark's `_metadata.file_path`. A file counts as new if any field changes."""

    path: str
    uri: str
    size: int
    modified: int

    @property
    def pattern(self) -> str:
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", self.path)


@dataclass(frozen=True)
class Arrivals:
    new: list[InputFile]
    unchanged: list[InputFile]
    any_gone: bool

    def rows(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        """Read the rows in a table's new files."""
        table = read_table(spark, data_dir, name)
        if not self.unchanged:
            return table
        reader = spark.read.schema(table.schema).option(
            "basePath", table_path(data_dir, name)
        )
        return reader.parquet(*(file.pattern for file in self.new))


@contextmanager
def arrivals(spark: SparkSession, source: str, ledger_path: str) -> Iterator[Arrivals]:
    """Yield the new and unchanged files at `source`, and mark them as processed in the ledger if the block succeeds.

    After an interrupted run the same files are yielded again, so the block must be idempotent. Input files are only
    listed, not opened.
    """
    ledger = Folder(spark, ledger_path)
    last_version = max(
        (int(name.removesuffix(".json")) for name in ledger.names("*.json")), default=0
    )
    processed = (
        {
            InputFile(**file)
            for file in json.loads(ledger.read_text(f"{last_version}.json"))
        }
        if last_version
        else set()
    )
    listing = spark.read.format("binaryFile").load(source)
    listing = listing.select(
        "path", "_metadata.file_path", "length", F.unix_micros("modificationTime")
    )
    files = [InputFile(*row) for row in listing.collect()]

    new = [file for file in files if file not in processed]
    unchanged = [file for file in files if file in processed]
    yield Arrivals(new, unchanged, any_gone=len(unchanged) < len(processed))
    if set(files) != processed:
        ledger.publish_text(
            f"{last_version + 1}.json", json.dumps(list(map(vars, files)))
        )


@contextmanager
def new_rows(
    spark: SparkSession, data_dir: str, name: str, store: str
) -> Iterator[DataFrame | None]:
    """Yield the rows in a table's new files since the last run on `store`, or None if no files are new."""
    with arrivals(
        spark, table_path(data_dir, name), f"{store}/taken/{name}"
    ) as input_files:
        yield input_files.rows(spark, data_dir, name) if input_files.new else None
