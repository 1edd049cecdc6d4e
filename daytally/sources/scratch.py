"""Working space in the shared folder named by `spark.checkpoint.dir`, which outlives any executor."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(
            r"local(-cluster)?(\[.*\])?", context.master
        ):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daytally-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that repeated reads don't recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
