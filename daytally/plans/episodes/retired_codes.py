"""Resolve retired activity codes to current codes by following their replacement chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.skew import lookup_join
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

RESOLVED = "resolved"
UNKNOWN = "unknown"
LOOP = "loop"


def resolve_code_book(code_book: DataFrame) -> DataFrame:
    """Return the `outcome` of every code in `code_book`, with `current_code` and `hops` for resolved codes.

    Uses pointer jumping: each iteration points a code at its target's target, so a chain of length n takes O(log n)
    iterations. Once an iteration makes no progress, the remaining codes are in, or lead into, a cycle.
    """
    is_current = F.col("replaced_by").isNull()
    chains = code_book.select(
        "activity_code",
        F.coalesce("replaced_by", "activity_code").alias("target"),
        F.when(is_current, 0).otherwise(1).cast("bigint").alias("hops"),
        F.when(is_current, RESOLVED).alias("outcome"),
    )
    prev_pending_count = None
    while True:
        chains = materialize(_jump_pointers(chains))
        pending_count = chains.where(F.col("outcome").isNull()).count()
        if pending_count in (0, prev_pending_count):
            break
        prev_pending_count = pending_count

    is_resolved = F.col("outcome") == RESOLVED
    return chains.select(
        "activity_code",
        F.coalesce("outcome", F.lit(LOOP)).alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("current_code"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    successors = chains.select(
        F.col("activity_code").alias("target"),
        F.struct("target", "hops", "outcome").alias("next"),
    )
    target_exists = F.col("next").isNotNull()
    return chains.join(successors, "target", "left").select(
        "activity_code",
        F.coalesce("next.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
        F.when(target_exists, F.col("next.outcome"))
        .otherwise(UNKNOWN)
        .alias("outcome"),
    )


def resolve_episodes(episodes: DataFrame, code_book: DataFrame) -> DataFrame:
    """Return the resolution outcome for each episode whose activity code is neither null nor current."""
    episode_codes = episodes.where(F.col("activity_code").isNotNull()).select(
        "episode_id", "activity_code"
    )
    joined = lookup_join(
        episode_codes, resolve_code_book(code_book), ["activity_code"], "left"
    )
    outdated = joined.where(~F.col("hops").eqNullSafe(0)).fillna(UNKNOWN, ["outcome"])
    return outdated.select(
        "episode_id", "activity_code", "outcome", "current_code", "hops"
    ).distinct()


def retired_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current activity code for every episode with a retired or unknown code."""
    return resolve_episodes(
        read_table(spark, data_dir, "episodes"),
        read_table(spark, data_dir, "activity_codes"),
    )
