"""Spark session builder tuned for wide diary tables. The library also works with any other session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Scans read hundreds of columns at once; small batches keep them all in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Projections over hundreds of columns are expensive to compile, and most jobs share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loading ICU's case mappings stalls the first `lower` in every JVM for ten seconds or more.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.checkpoint.compress": "true",
    # Streams checkpoint in every micro-batch, so let Spark clean up its own checkpoints once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    conf = (
        SparkConf()
        .setAppName("daytally")
        .setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
