"""Tests for streaming jobs with incremental, out-of-order input and restarts between batches."""

from datetime import datetime

import pytest

from daytally.operators.skew import deduplicate_stream
from daytally.settings import MAX_BATCH_BYTES
from daytally.sources.tables import read_table_stream
from daytally.streaming.diaries import stream_csv_summary, stream_time_use_report
from daytally.streaming.episodes import (
    stream_completed_days,
    stream_rolling_class_minutes,
)
from daytally.streaming.revisions import stream_revised_report
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import generate_edge_case_tables, write_tables
from tests.statements import SQL_BY_JOB
from tests.stopping import stopped_at_write

STREAMED_TABLES = {
    stream_time_use_report: "diaries",
    stream_csv_summary: "diary_lines",
    stream_rolling_class_minutes: "episodes",
    stream_completed_days: "episodes",
    stream_revised_report: "diary_revisions",
}


class StreamHarness:
    """Test harness for a streaming job. Each deliver() call appends a third of the rows to its source table."""

    def __init__(self, spark, job, base_dir):
        self._spark = spark
        self._job = job
        self._folder = base_dir
        tables = generate_edge_case_tables()
        rows = tables.pop(STREAMED_TABLES[job])
        self._parts = [rows[start::3] for start in range(3)]
        self._data_dir = write_tables(tables, base_dir / "data")

    def deliver(self) -> None:
        write_tables(
            {STREAMED_TABLES[self._job]: self._parts.pop()}, self._folder / "data"
        )

    def catch_up_and_compare(self) -> None:
        result = self._job(self._spark, self._data_dir, str(self._folder / "store"))
        assert_matches_sql(result, self._data_dir, SQL_BY_JOB[self._job])


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_result_matches_reference_sql_after_each_restart(spark, tmp_path, job):
    harness = StreamHarness(spark, job, tmp_path)
    for _ in range(3):
        harness.deliver()
        harness.catch_up_and_compare()
    harness.catch_up_and_compare()


@pytest.mark.parametrize(
    "job", [stream_time_use_report, stream_completed_days], ids=lambda job: job.__name__
)
def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, job):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES.key, "1")
    harness = StreamHarness(session, job, tmp_path)
    for _ in range(3):
        harness.deliver()

    harness.catch_up_and_compare()
    assert len(list(tmp_path.glob("store/checkpoint/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    "job, write, published",
    [
        (stream_time_use_report, 1, False),
        (stream_rolling_class_minutes, 1, True),
        (stream_completed_days, 1, False),
        (stream_completed_days, 1, True),
        (stream_revised_report, 1, True),
        (stream_revised_report, 2, True),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, job, write, published
):
    harness = StreamHarness(spark, job, tmp_path)
    harness.deliver()
    harness.catch_up_and_compare()
    harness.deliver()
    with stopped_at_write(write, published):
        harness.catch_up_and_compare()
    harness.deliver()
    harness.catch_up_and_compare()


def test_hot_key_is_partially_deduplicated_before_reaching_state_store(spark, tmp_path):
    data_dir = write_tables(
        {"episodes": [{"episode_id": 1}] * 25_000 + [{"episode_id": 2}]}, tmp_path
    )
    episodes = deduplicate_stream(
        read_table_stream(spark, data_dir, "episodes").select("episode_id"),
        "episode_id",
    )
    query = (
        episodes.writeStream.format("memory")
        .queryName("thinned")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    assert collect_sorted_rows(spark.table("thinned")) == [(1,), (2,)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 2
    )


def test_late_arriving_episode_moves_completion_time_earlier(spark, tmp_path):
    def ingest_episodes(*episodes: tuple[int, int, int]) -> list[tuple]:
        rows = [
            {
                "episode_id": episode_id,
                "tucaseid": 1,
                "received_at": datetime(2024, 1, day),
                "duration_min": minutes,
            }
            for episode_id, day, minutes in episodes
        ]
        data_dir = write_tables({"episodes": rows}, tmp_path / "data")
        return collect_sorted_rows(
            stream_completed_days(spark, data_dir, str(tmp_path / "store"))
        )

    assert ingest_episodes((1, 2, 1000), (2, 3, 440), (3, 4, 5), (4, 5, 5)) == [
        (1, 4, 1450, datetime(2024, 1, 3), 2)
    ]
    assert ingest_episodes((1, 2, 1000), (5, 1, 440)) == [
        (1, 5, 1890, datetime(2024, 1, 2), 3)
    ]
