"""Persisted per-respondent summary, kept up to date by upserting revisions."""

from pyspark.sql import DataFrame, SparkSession

from daytally.plans.revisions.entries import (
    ENTRY_SCHEMA,
    PRECEDENCE_COLUMNS,
    VALUE_COLUMNS,
    build_original_entries,
    build_revision_entries,
)
from daytally.sources.intake import new_rows
from daytally.sources.scratch import new_scratch_path
from daytally.sources.stored import KeyedTable


class RevisedSummary:
    """Per-respondent summary that reflects all revisions merged so far.

    Precedence depends only on the revision dates, so merges are idempotent and order-independent. An interrupted merge
    leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.entries = KeyedTable(
            spark, path, ENTRY_SCHEMA, "tucaseid", PRECEDENCE_COLUMNS
        )

    def add_diaries(self, diaries: DataFrame) -> None:
        self.entries.merge(build_original_entries(diaries))

    def merge_revisions(self, revisions: DataFrame) -> None:
        """Insert new respondents, update corrected ones and delete withdrawn ones."""
        self.entries.merge(build_revision_entries(revisions))

    def read(self) -> DataFrame:
        """Return active respondents with their effective `revision_id`, which is null if they were never revised."""
        return (
            self.entries.read()
            .where("counted")
            .select("tucaseid", *VALUE_COLUMNS, "revision_id")
        )


def revisions_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge corrections, new respondents and withdrawals into the stored summary and return it."""
    store = store or new_scratch_path(spark, "revised-summary")
    summary = RevisedSummary(spark, store)
    for table_name, merge in (
        ("diaries", summary.add_diaries),
        ("diary_revisions", summary.merge_revisions),
    ):
        with new_rows(spark, data_dir, table_name, store) as new_df:
            if new_df is not None:
                merge(new_df)
    return summary.read()
