"""SCD Type 2 history of each respondent's summary, with validity periods for auditing past figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.ordered import OrderedGroups
from daytally.operators.rows import get_latest_records
from daytally.operators.skew import HotKeys
from daytally.plans.revisions.entries import (
    VALUE_COLUMNS,
    build_original_entries,
    build_revision_entries,
)
from daytally.sources.scratch import new_scratch_path
from daytally.sources.sinks import write_and_read
from daytally.sources.tables import read_table


def build_history(diaries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one version per run of consecutive identical summaries in each respondent's timeline.

    `valid_from` is null for the original diary and `valid_to` is null for the current version. Withdrawals and entries
    outside the labor force close a version. Revisions with the same timestamp are deduplicated, keeping the highest ID.
    """
    revision_entries = get_latest_records(
        build_revision_entries(revisions), ["tucaseid", "revised_at"], ["revision_id"]
    )
    entries = build_original_entries(diaries).unionByName(revision_entries)
    states = entries.select(
        "tucaseid",
        "revised_at",
        F.when(F.col("counted"), F.struct(*VALUE_COLUMNS)).alias("state"),
    )
    state = F.col("state")
    changes = (
        OrderedGroups.of(states, HotKeys.find(revisions, ["tucaseid"]), ["revised_at"])
        .previous("state_before", state)
        .where(~state.eqNullSafe(F.col("state_before")))
        .sum_before("earlier_versions", state.isNotNull().cast("int"))
        .following("valid_to", F.col("revised_at"))
    )
    return changes.rows.where(state.isNotNull()).select(
        "tucaseid",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        F.col("revised_at").alias("valid_from"),
        "valid_to",
        "state.*",
    )


def summary_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write and return every version of each respondent's summary with its validity period."""
    history = build_history(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "diary_revisions"),
    )
    return write_and_read(history, store or new_scratch_path(spark, "summary-history"))
