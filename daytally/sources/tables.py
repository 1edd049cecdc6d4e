"""Readers for the input tables in a data directory. Each is a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.functions.wide import constant_array
from daytally.settings import MAX_BATCH_BYTES
from daytally.sources.folders import Folder

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp_ntz, raw_line string"

# `diaries` and `diary_revisions` are omitted because their activity columns are inferred from the files.
DECLARED_SCHEMAS = {
    "diary_lines": _LINES_SCHEMA,
    "partner_lines": _LINES_SCHEMA,
    "episodes": (
        "episode_id bigint, tucaseid bigint, activity_code string, started_at timestamp_ntz, duration_min int, "
        "place string, companions array<string>, verbatim string, received_at timestamp_ntz"
    ),
    "replicate_factors": "tucaseid bigint, factors array<double>",
    "activity_codes": "activity_code string, activity_label string, replaced_by string",
    "class_rules": "rule_id bigint, scheme string, priority int, code_prefix string, class_name string",
    "answer_ranges": "range_id bigint, column_name string, low_value int, high_value int, meaning string",
    "population_totals": "total_id bigint, tuyear int, margin string, category string, person_days bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).holds(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream that picks up new files. A large backlog is split across several micro-batches."""
    schema = DECLARED_SCHEMAS.get(name) or read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark)
    )
    # The file stream source rejects a single-file path, but a glob pattern works for both files and directories.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def diary_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the column names of the `diaries` table, which are also the fields of the diary CSV files."""
    return read_table(spark, data_dir, "diaries").columns


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if its splits would occupy at most half of the cores.

    Intended for text that is cheap to shuffle and expensive to parse. Input with enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a model's parameters, from literals so that it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = constant_array(
        [dict(zip(row_type.names, row)) for row in rows], row_type.simpleString()
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
