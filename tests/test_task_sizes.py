"""Tests that task count scales with the number of episodes while task size stays bounded."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.respondents import age_label
from daytally.operators.skew import HotKeys
from daytally.plans.episodes.context import labelled_episodes, profile_by_quarter
from daytally.plans.episodes.timeline import count_transitions
from daytally.plans.episodes.wide_table import reconcile, to_wide_table
from daytally.plans.models.sequences import sequence_vectors
from daytally.settings import MAX_GROUP_ROWS, TASK_ROWS
from tests.comparing import collect_sorted_rows

parametrize_sizes = pytest.mark.parametrize("people, tasks", [(150, 6), (300, 12)])


@pytest.fixture
def session(spark) -> SparkSession:
    session = spark.newSession()
    session.conf.set(TASK_ROWS.key, "100")
    return session


def episodes(session: SparkSession, people: int) -> DataFrame:
    """Build two 15-minute episodes per respondent (sleep at 04:00, work at 05:00), each appearing twice."""
    return session.range(4 * people).selectExpr(
        "id DIV 2 AS episode_id",
        "id DIV 4 AS tucaseid",
        "if(id % 4 < 2, 't010101', 't050101') AS activity_code",
        "make_timestamp_ntz(2020, 1, 1, if(id % 4 < 2, 4, 5), 0, 0) AS started_at",
        "15 AS duration_min",
        "array('friend') AS companions",
    )


def diaries(session: SparkSession, people: int) -> DataFrame:
    """Build diaries that match `episodes`, except that the first respondent's activity minutes are all zero."""
    activity_exprs = [f"if(id = 0, 0, 15) AS {code}" for code in ("t010101", "t050101")]
    return session.range(people).selectExpr(
        "id AS tucaseid", "1 AS telfs", "30 AS teage", *activity_exprs
    )


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_respondent_partition_counts(plan: str) -> set[int]:
    return set(map(int, re.findall(r"hashpartitioning\(tucaseid#\w+, (\d+)\)", plan)))


@parametrize_sizes
def test_wide_table_partition_count_scales_with_input(session, capsys, people, tasks):
    wide_df = to_wide_table(episodes(session, people), ["t010101", "t050101"])

    assert get_respondent_partition_counts(get_final_plan(wide_df, capsys)) == {tasks}
    assert collect_sorted_rows(wide_df, "tucaseid", "t010101", "t050101") == [
        (i, 15, 15) for i in range(people)
    ]


def test_distinct_bounds_partition_size_for_non_hot_keys(session):
    session.conf.set(MAX_GROUP_ROWS.key, "40")
    df = session.range(1200).selectExpr("greatest(id, 50) AS key", "id")
    hot_keys = HotKeys.find(df, ["key"])
    sizes = [
        size
        for _, size in hot_keys.distinct(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]

    assert hot_keys and sum(sizes) == 1200 and max(sizes) < 150


@parametrize_sizes
def test_sequence_vectors_partition_count_scales_with_input(
    session, capsys, people, tasks
):
    vectors_df = sequence_vectors(episodes(session, people))

    assert get_respondent_partition_counts(get_final_plan(vectors_df, capsys)) == {
        tasks
    }
    assert [sum(row.vector) for row in vectors_df.collect()] == [0.75] * people


@pytest.mark.parametrize("people, tasks", [(30, 6), (60, 12)])
def test_reconcile_shuffles_once_and_scales_partition_count(
    session, capsys, people, tasks
):
    mismatches_df = reconcile(diaries(session, people + 1), episodes(session, people))
    plan = get_final_plan(mismatches_df, capsys)

    assert (
        get_respondent_partition_counts(plan) == {tasks}
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert collect_sorted_rows(mismatches_df) == [
        (0, "t010101", 0, 15),
        (0, "t050101", 0, 15),
    ]


@parametrize_sizes
def test_label_join_partitions_by_respondent_without_broadcast(
    session, capsys, people, tasks
):
    labelled_df = labelled_episodes(
        episodes(session, people), diaries(session, people), age_label(), "companions"
    )
    plan = get_final_plan(labelled_df, capsys)

    assert get_respondent_partition_counts(plan) == {tasks} and "Broadcast" not in plan
    assert collect_sorted_rows(labelled_df, "episode_id", "age") == [
        (i, "active") for i in range(2 * people)
    ]


@parametrize_sizes
def test_transitions_partition_count_scales_with_input(session, capsys, people, tasks):
    transitions_df = count_transitions(episodes(session, people))

    assert get_respondent_partition_counts(get_final_plan(transitions_df, capsys)) == {
        tasks
    }
    assert collect_sorted_rows(transitions_df) == [
        ("t010101", "t050101", people, people, 1.0)
    ]


@parametrize_sizes
def test_quarter_hour_profile_partition_count_scales_with_input(
    session, capsys, people, tasks
):
    profile_df = profile_by_quarter(episodes(session, people), diaries(session, people))
    plan = get_final_plan(profile_df, capsys)

    assert get_respondent_partition_counts(plan) == {tasks} and "Broadcast" not in plan
    assert collect_sorted_rows(profile_df, "quarter_no", "total_minutes") == [
        (16, 15 * people),
        (20, 15 * people),
    ]


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("people", [300, 600])
def test_profile_bounds_partition_size_with_skewed_respondent(session, people):
    session.conf.set(MAX_GROUP_ROWS.key, "40")
    skewed_df = episodes(session, people).withColumn(
        "tucaseid", F.greatest("tucaseid", F.lit(20))
    )
    sizes = get_partition_sizes(
        labelled_episodes(skewed_df, diaries(session, people), age_label())
    )
    profile_df = profile_by_quarter(skewed_df, diaries(session, people))

    assert sum(sizes) == 2 * people and max(sizes) < 150
    assert collect_sorted_rows(profile_df, "quarter_no", "total_minutes") == [
        (16, 15 * people),
        (20, 15 * people),
    ]


@pytest.mark.parametrize("different, copies", [(600, 0), (1200, 500)])
def test_distinct_deduplicates_hot_key_in_bounded_partitions(
    session, different, copies
):
    session.conf.set(MAX_GROUP_ROWS.key, "40")
    # Every row appears twice; the row containing a null has `copies` additional duplicates.
    values_expr = "array(nullif(greatest(id, 0) DIV 2, 0)) AS values"
    df = session.range(-copies, 2 * different).selectExpr("7 AS key", values_expr)
    sizes = get_partition_sizes(HotKeys.find(df, ["key"]).distinct(df))

    assert sum(sizes) == different and max(sizes) < 150


def test_broadcast_join_does_not_repartition_hot_key_rows(session):
    session.conf.set(MAX_GROUP_ROWS.key, "40")
    df = session.range(0, 1200, numPartitions=2).selectExpr(
        "greatest(id, 50) AS key", "id"
    )
    lookup_df = F.broadcast(session.range(1200).toDF("key"))

    assert get_partition_sizes(HotKeys.find(df, ["key"]).join(df, lookup_df)) == [
        600,
        600,
    ]
