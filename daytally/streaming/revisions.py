"""Streaming report updated by corrections and withdrawals, which can move respondents between groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import GROUP
from daytally.operators.rows import get_latest_records
from daytally.operators.totals import (
    TOTAL_COLUMNS,
    merge_totals_exprs,
    rounded_hours,
    aggregate_totals,
)
from daytally.plans.revisions.entries import (
    PRECEDENCE_COLUMNS,
    entry_struct,
    build_revision_entries,
    compute_signed_deltas,
)
from daytally.plans.revisions.upsert import RevisedSummary
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.stored import SnapshotTable
from daytally.sources.tables import read_table, read_table_stream
from daytally.streaming.job import StreamingJob


class RevisedReport(StreamingJob):
    """Incremental report over `diaries` and the revisions streamed so far, published after each micro-batch.

    The diaries are summarized on the first start only. After that, each micro-batch subtracts the entries it
    supersedes from the report totals and adds their replacements.
    """

    def __init__(self, spark: SparkSession, path: str, diaries: DataFrame):
        super().__init__(spark, path)
        self._diaries = diaries
        self._summary = RevisedSummary(spark, f"{path}/summary")
        self._report = SnapshotTable(spark, f"{path}/report")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if not self._report.exists():
            self._summary.add_diaries(self._diaries)
            self._publish(aggregate_totals(self._summary.read(), GROUP))
        return build_revision_entries(stream_df).writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Write the report first, recording the batch ID. If the job stops between the two writes, the replayed batch
        # skips the report, whose delta could no longer be computed, and reruns the entry merge, which is idempotent.
        latest_df = materialize(
            get_latest_records(batch_df, ["tucaseid"], PRECEDENCE_COLUMNS)
        )
        if not self._report.has_batch(batch_id):
            existing_df = self._summary.entries.rows_for(latest_df).select(
                "tucaseid", entry_struct().alias("old")
            )
            joined_df = latest_df.select("tucaseid", entry_struct().alias("new")).join(
                existing_df, "tucaseid", "left"
            )
            deltas_df = aggregate_totals(
                compute_signed_deltas(joined_df), GROUP, F.col("sign")
            )
            totals_df = (
                self._report.read()
                .select(*GROUP, *TOTAL_COLUMNS)
                .unionByName(deltas_df)
            )
            self._publish(
                totals_df.groupBy(*GROUP).agg(*merge_totals_exprs()), batch_id
            )
        self._summary.entries.merge(latest_df)

    def _publish(self, totals_df: DataFrame, batch_id: int | None = None) -> None:
        self._report.replace(
            totals_df.where(F.col("diary_rows") > 0).select("*", *rounded_hours()),
            batch_id,
        )

    def read(self) -> DataFrame:
        return (
            self._report.read()
            .select(*GROUP, F.col("diary_rows").alias("respondents"), *CLASSES)
            .orderBy(*GROUP)
        )


def stream_revised_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the stream of corrections and withdrawals and return the updated main report."""
    job = RevisedReport(
        spark,
        store or new_scratch_path(spark, "revised-report"),
        read_table(spark, data_dir, "diaries"),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "diary_revisions"))
