"""Estimate distinct respondents per activity using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import explode_code_tiers, is_activity_code
from daytally.sources.scratch import new_scratch_path
from daytally.sources.stored import SnapshotTable
from daytally.sources.tables import read_table

# 2**14 registers: at most 16 kB per code, for a standard error of 0.8%.
REGISTER_BITS = 14


class ReachSketches:
    """Persist one HyperLogLog sketch of respondent IDs per full activity code.

    Updates are idempotent: duplicate rows and replayed batches do not inflate the counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, "activity_code string, sketch binary")

    def add(self, episodes: DataFrame) -> None:
        valid_episodes = episodes.where(is_activity_code(F.col("activity_code")))
        sketches = valid_episodes.groupBy("activity_code").agg(
            F.hll_sketch_agg("tucaseid", REGISTER_BITS).alias("sketch")
        )
        if self._table.exists():
            combined = sketches.unionByName(self._table.read())
            sketches = combined.groupBy("activity_code").agg(
                F.hll_union_agg("sketch").alias("sketch")
            )
        self._table.replace(sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct respondents per category, group and full code, using only the stored sketches."""
        tier_sketches = self._table.read().select(
            "sketch", explode_code_tiers(F.col("activity_code"))
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return tier_sketches.groupBy("code_prefix", "tier").agg(
            estimate.alias("respondents")
        )


def approx_activity_reach(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate the number of distinct respondents for each activity, group and category."""
    sketches = ReachSketches(spark, store or new_scratch_path(spark, "reach-sketches"))
    sketches.add(read_table(spark, data_dir, "episodes"))
    return sketches.estimates()
