"""Streaming jobs for diaries: build the report from wide rows and the summary from CSV lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daytally.functions.respondents import GROUP
from daytally.functions.wide import quoted
from daytally.operators.csv_rows import respondent_id, summarize_lines
from daytally.operators.summary import HOURS_SCHEMA, LABELS_SCHEMA, summarize
from daytally.operators.totals import rounded_hours, aggregate_totals
from daytally.sources.scratch import new_scratch_path
from daytally.sources.stored import SnapshotTable
from daytally.sources.tables import diary_columns, read_table_stream
from daytally.streaming.job import StreamingJob


class LiveReport(StreamingJob):
    """Publishes the main report over wide diary rows after each micro-batch. State is just twelve rows of totals."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._report = SnapshotTable(
            spark,
            f"{path}/report",
            f"{LABELS_SCHEMA}, diary_rows bigint, {HOURS_SCHEMA}",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        report = aggregate_totals(summarize(stream), GROUP).select(
            *GROUP, "diary_rows", *rounded_hours()
        )
        return report.writeStream.outputMode("complete").foreachBatch(
            self._report.replace
        )

    def read(self) -> DataFrame:
        return self._report.read().orderBy(*GROUP)


class LiveSummary(StreamingJob):
    """Converts CSV lines to summary rows. The job is stateless, and Spark's file sink writes each row exactly once."""

    def __init__(self, spark: SparkSession, path: str, column_names: Sequence[str]):
        super().__init__(spark, path)
        self._names = column_names

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        summary = summarize_lines(
            stream, self._names, "line_id", respondent_id(self._names)
        )
        return summary.writeStream.format("parquet").option(
            "path", f"{self.path}/summary"
        )

    def read(self) -> DataFrame:
        schema = f"line_id bigint, {quoted(self._names[0])} string, {LABELS_SCHEMA}, {HOURS_SCHEMA}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/summary")


def stream_time_use_report(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the main report from the diary stream and return it."""
    job = LiveReport(spark, store or new_scratch_path(spark, "live-report"))
    return job.catch_up(read_table_stream(spark, data_dir, "diaries"))


def stream_csv_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Convert the stream of CSV lines to summary rows, writing each exactly once, and return the summary."""
    job = LiveSummary(
        spark,
        store or new_scratch_path(spark, "live-summary"),
        diary_columns(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "diary_lines"))
