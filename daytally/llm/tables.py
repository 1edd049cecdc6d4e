"""Read corpus tables from a data directory and write staging tables to shared storage."""

from pyspark.sql import DataFrame, SparkSession

from daytally.sources.scratch import new_scratch_path
from daytally.sources.sinks import write_and_read
from daytally.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is too small for one split per core, since text processing is expensive."""
    df = spark.read.parquet(table_path(data_dir, name))
    n_cores = spark.sparkContext.defaultParallelism
    file_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(n_cores) if file_bytes < n_cores * _MIN_SPLIT_BYTES else df


def write_staging_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as a table in shared storage, so that it survives executor loss, and read it back.

    Upstream shuffle files are not needed once the table is written, so eager shuffle cleanup is enabled for the write.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_read(df, new_scratch_path(spark, name))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
