"""Tests for late-arriving, duplicate and multi-batch revisions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from daytally.plans.revisions.duckdb_sql import (
    REPORT_EDITIONS_SQL,
    REVISED_RESPONDENTS_SQL,
)
from daytally.plans.revisions.editions import ReportEditions
from daytally.plans.revisions.history import build_history
from daytally.plans.revisions.upsert import RevisedSummary
from daytally.sources.tables import read_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.made_up import make_diary, frame
from tests.stopping import stopped_at_write


def make_revision(
    revision_id: int, day: int, record: dict, withdrawn: bool = False
) -> dict:
    timestamp = datetime(2024, 1, day)
    return {
        "revision_id": revision_id,
        "revised_at": timestamp,
        "received_at": timestamp,
        "withdrawn": withdrawn,
        **record,
    }


def test_batch_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    revisions = read_table(spark, odd_dir, "diary_revisions")
    summary = RevisedSummary(spark, str(tmp_path))
    for year in (2023, 2020, 2022, 2021, 2020):
        summary.merge_revisions(revisions.where(F.year("revised_at") == year))
    summary.add_diaries(read_table(spark, odd_dir, "diaries"))

    assert_matches_sql(summary.read(), odd_dir, REVISED_RESPONDENTS_SQL)


def test_interrupted_withdrawal_can_be_retried_and_supersedes_older_revision(
    spark, tmp_path
):
    summary = RevisedSummary(spark, str(tmp_path))
    summary.add_diaries(frame(spark, "diaries", [make_diary(1), make_diary(2)]))
    withdrawal = frame(
        spark, "diary_revisions", [make_revision(1, 9, {"tucaseid": 1}, withdrawn=True)]
    )
    with stopped_at_write(1):
        summary.merge_revisions(withdrawal)
    assert collect_sorted_rows(summary.read(), "tucaseid") == [(1,), (2,)]

    summary.merge_revisions(withdrawal)
    summary.merge_revisions(
        frame(
            spark,
            "diary_revisions",
            [make_revision(2, 8, make_diary(1)), make_revision(3, 8, make_diary(3))],
        )
    )
    assert collect_sorted_rows(summary.read(), "tucaseid", "revision_id") == [
        (2, None),
        (3, 3),
    ]


@pytest.mark.parametrize(
    "first_batch",
    ["year(received_at) < 2022", "year(received_at) >= 2022", "revision_id < 99"],
)
def test_editions_refresh_recovers_from_interrupted_second_batch(
    spark, odd_dir, tmp_path, first_batch
):
    revisions = read_table(spark, odd_dir, "diary_revisions")
    editions = ReportEditions(spark, str(tmp_path))
    editions.add_diaries(read_table(spark, odd_dir, "diaries"))
    editions.refresh(revisions.where(first_batch))
    with stopped_at_write(2):
        editions.refresh(revisions.where(f"NOT {first_batch}"))
    editions.refresh(revisions.where(f"NOT {first_batch}"))

    assert_matches_sql(editions.read(), odd_dir, REPORT_EDITIONS_SQL)


def test_history_merges_unchanged_versions_and_closes_interval_on_withdrawal(spark):
    revisions = [
        make_revision(1, 1, make_diary(1, t500101=5)),
        make_revision(2, 2, make_diary(1, t050101=999)),
        make_revision(3, 2, make_diary(1, t050101=60)),
        make_revision(4, 3, make_diary(1, t050101=60), withdrawn=True),
        make_revision(5, 4, make_diary(1, t050101=60)),
    ]
    history = build_history(
        frame(spark, "diaries", [make_diary(1)]),
        frame(spark, "diary_revisions", revisions),
    )

    assert collect_sorted_rows(
        history, "version_no", "valid_from", "valid_to", "work"
    ) == [
        (1, None, datetime(2024, 1, 2), 0.0),
        (2, datetime(2024, 1, 2), datetime(2024, 1, 3), 1.0),
        (3, datetime(2024, 1, 4), None, 1.0),
    ]
