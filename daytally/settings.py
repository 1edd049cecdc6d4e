"""The library's size limits. Each can be overridden per session, like any other Spark setting."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across several tasks in joins and ordered scans.
MAX_GROUP_ROWS = ConfigLimit("spark.daytally.maxGroupRows", 500_000)

# Target number of rows per task in per-key operations, regardless of table size.
TASK_ROWS = ConfigLimit("spark.daytally.taskRows", 500_000)

# Lookup tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.daytally.maxBroadcastBytes", 64 * 1024 * 1024)

# Approximate input size per micro-batch, which bounds the work lost when a stream is interrupted.
MAX_BATCH_BYTES = ConfigLimit("spark.daytally.maxBatchBytes", 256 * 1024**3)
