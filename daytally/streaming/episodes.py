"""Streaming jobs for episodes, which may be duplicated or arrive arbitrarily late.

No watermark is set, because late episodes must never be dropped. The ids used for deduplication are kept on disk in
Spark's state store, partitioned by hash.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daytally.functions.activities import classify_code
from daytally.functions.clock import MINUTES_PER_DAY, has_plausible_duration
from daytally.operators.ordered import OrderedGroups
from daytally.operators.skew import HotKeys, deduplicate_stream
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.stored import KeyedTable, SnapshotTable
from daytally.sources.tables import read_table_stream
from daytally.streaming.job import LARGE_STATE_SETTINGS, StreamingJob

WINDOW_WEEKS = 4
WINDOWS_SCHEMA = "window_start date, activity_class string, episode_count bigint, total_minutes bigint"
DAYS_SCHEMA = (
    "tucaseid bigint, episode_count bigint, total_minutes bigint, completed_at timestamp_ntz, later_episodes bigint, "
    "arrivals array<struct<received_at: timestamp_ntz, episodes: bigint, minutes: bigint>>, batch_id bigint"
)


def _deduplicate_valid_episodes(
    episodes: DataFrame, *columns: Column | str
) -> DataFrame:
    return deduplicate_stream(
        episodes.where(has_plausible_duration()).select("episode_id", *columns),
        "episode_id",
    )


class RollingClassMinutes(StreamingJob):
    """Aggregates episode counts and minutes per activity class over four-week sliding windows that start on Mondays.

    The stream aggregates by week only. After each micro-batch, every window is computed from its four weekly rows.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._windows = SnapshotTable(spark, f"{path}/windows", WINDOWS_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        week_start = F.trunc(F.col("started_at").cast("date"), "week").alias("monday")
        activity_class = classify_code(F.col("activity_code")).alias("activity_class")
        episodes = _deduplicate_valid_episodes(
            stream.where(F.isnotnull("started_at")),
            week_start,
            activity_class,
            "duration_min",
        )
        weekly_totals = episodes.groupBy("monday", "activity_class").agg(
            F.count("*").alias("episodes"), F.sum("duration_min").alias("minutes")
        )
        return weekly_totals.writeStream.outputMode("complete").foreachBatch(
            self._store
        )

    def _store(self, weekly_totals: DataFrame, batch_id: int) -> None:
        window_starts = F.array(
            *[
                F.date_sub("monday", 7 * week_offset)
                for week_offset in range(WINDOW_WEEKS)
            ]
        )
        window_totals = (
            weekly_totals.withColumn("window_start", F.explode(window_starts))
            .groupBy("window_start", "activity_class")
            .agg(
                F.sum("episodes").alias("episode_count"),
                F.sum("minutes").alias("total_minutes"),
            )
        )
        self._windows.replace(window_totals, batch_id)

    def read(self) -> DataFrame:
        return self._windows.read()


class CompletedDays(StreamingJob):
    """Maintains one row per respondent, recording when their episodes first added up to 24 hours.

    A late episode with an early `received_at` can move the completion time earlier, so each row stores totals for
    every arrival timestamp up to completion (at most 1440). The completion time never moves later, so all arrivals
    after it are aggregated into a single entry.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._days = KeyedTable(
            spark, f"{path}/days", DAYS_SCHEMA, "tucaseid", ["batch_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return _deduplicate_valid_episodes(
            stream, "tucaseid", "received_at", "duration_min"
        ).writeStream.foreachBatch(self._store)

    def _store(self, episodes: DataFrame, batch_id: int) -> None:
        # Spark requires every micro-batch to be fully consumed, even one that is already committed to the table.
        arrivals = materialize(
            episodes.groupBy("tucaseid", "received_at").agg(
                F.count("*").alias("episodes"), F.sum("duration_min").alias("minutes")
            )
        )
        if self._days.has_batch(batch_id):
            return
        hot_keys = HotKeys.find(arrivals, ["tucaseid"])
        stored_arrivals = self._days.rows_for(arrivals).select(
            "tucaseid", F.inline("arrivals")
        )
        days = _compute_day_completion(arrivals.unionByName(stored_arrivals), hot_keys)
        self._days.merge(
            days.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("arrivals", "batch_id")


def _compute_day_completion(arrivals: DataFrame, hot_keys: HotKeys) -> DataFrame:
    agg_exprs = [F.sum("episodes").alias("episodes"), F.sum("minutes").alias("minutes")]
    arrival_totals = arrivals.groupBy("tucaseid", "received_at").agg(*agg_exprs)
    running_totals = (
        OrderedGroups.of(arrival_totals, hot_keys, ["received_at"])
        .sum_before("earlier", F.col("minutes"))
        .rows
    )
    is_after_completion = F.col("earlier") >= MINUTES_PER_DAY
    entries = running_totals.groupBy(
        "tucaseid",
        F.when(~is_after_completion, F.col("received_at")).alias("needed_at"),
    ).agg(F.min("received_at").alias("received_at"), *agg_exprs)
    return entries.groupBy("tucaseid").agg(
        F.sum("episodes").alias("episode_count"),
        F.sum("minutes").alias("total_minutes"),
        F.when(F.sum("minutes") >= MINUTES_PER_DAY, F.max("needed_at")).alias(
            "completed_at"
        ),
        F.sum(
            F.when(F.col("needed_at").isNull(), F.col("episodes")).otherwise(0)
        ).alias("later_episodes"),
        F.collect_list(F.struct("received_at", "episodes", "minutes")).alias(
            "arrivals"
        ),
    )


def stream_rolling_class_minutes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return minutes of needs, work and leisure per four-week sliding window, handling late and duplicate episodes."""
    job = RollingClassMinutes(
        spark, store or new_scratch_path(spark, "rolling-minutes")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "episodes"))


def stream_completed_days(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each respondent's totals from the episode stream, with the time at which all 24 hours were reported."""
    job = CompletedDays(spark, store or new_scratch_path(spark, "completed-days"))
    return job.catch_up(read_table_stream(spark, data_dir, "episodes"))
