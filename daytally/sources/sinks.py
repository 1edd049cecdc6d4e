"""Write-once sinks. The output path must not already exist."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    rejected_count: int


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back. Fails if `path` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(
    df: DataFrame, path: str, row_weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Like `write_and_read`, but also count rows during the write. Each row counts `row_weight` times."""
    observation = Observation()
    written_df = write_and_read(
        df.observe(observation, F.sum(F.lit(row_weight)).alias("rows")), path
    )
    return written_df, observation.get.get("rows") or 0


def write_with_quarantine(
    df: DataFrame, is_valid: Column, path: str
) -> ValidationResult:
    """Write valid rows to `<path>/status=accepted` and the rest to `<path>/status=rejected`, in a single pass."""
    status = F.when(is_valid, "accepted").otherwise("rejected")
    written_df = write_and_read(df.withColumn("status", status), path, "status")
    accepted, rejected = (
        written_df.where(F.col("status") == value).drop("status")
        for value in ("accepted", "rejected")
    )
    return ValidationResult(accepted, rejected, rejected.count())
