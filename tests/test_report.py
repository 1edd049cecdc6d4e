"""Tests for the DataFrame, SQL, typed and persisted implementations of the main report."""

import pytest
from pyspark.sql import functions as F

from daytally.functions.activities import SchemaMismatchError
from daytally.operators.summary import summarize
from daytally.plans.report.calendar import decompose_changes
from daytally.plans.report.group_means import (
    days_with_most_work,
    group_report,
    report_with_margins,
)
from daytally.plans.report.partials import YearlyTotals
from daytally.plans.report.sql_view import build_report_sql, report_through_sql
from daytally.plans.report.typed import (
    RECORD_SCHEMA,
    DayRecord,
    as_records,
    collect_report,
    quarantine_incomplete_records,
    typed_report,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import make_diary, frame

DIARIES = [
    make_diary(
        1,
        teage=22,
        t010101=480,
        t180381=60,
        t050101=480,
        t180501=30,
        t020101=360,
        t180280=30,
    ),
    make_diary(2, telfs=2, tesex=2, t010101=600, t020101=840),
    make_diary(3, telfs=3, t010101=540, t050101=60, t020101=840),
    make_diary(4, telfs=4, tesex=2, teage=56, t010101=675, t020101=705, t500101=60),
    make_diary(5, telfs=5, t010101=1440),
    make_diary(6, telfs=0, tesex=None, teage=14, t010101=555, t020101=885),
    make_diary(7, teage=15, t010101=None, t050101=240, t020101=1200),
]
EXPECTED_REPORT = [
    ("not working", "female", "elder", 10.3, 0.0, 13.3),
    ("not working", "male", "active", 9.0, 1.0, 14.0),
    ("working", "female", "active", 10.0, 0.0, 14.0),
    ("working", "male", "young", 9.0, 6.3, 13.3),
]


@pytest.fixture
def summary(spark):
    return summarize(frame(spark, "diaries", DIARIES), "tucaseid")


@pytest.mark.parametrize("route", [group_report, report_through_sql])
def test_report_matches_hand_computed_rows_in_order(summary, route):
    assert [tuple(row) for row in route(summary).collect()] == EXPECTED_REPORT


def test_all_implementations_agree_on_rows_without_nulls(summary):
    non_null_df = summary.dropna()
    for report_fn in (report_through_sql, typed_report):
        assert report_fn(non_null_df).collect() == group_report(non_null_df).collect()


def test_report_rounds_half_up(spark):
    ties = range(3, 1440, 6)
    diaries = [
        make_diary(tie, t050101=tie + offset) for tie in ties for offset in (-2, 1, 1)
    ]
    one_group_per_tie = summarize(
        frame(spark, "diaries", diaries), "tucaseid"
    ).withColumn("age", F.col("tucaseid"))
    assert collect_sorted_rows(group_report(one_group_per_tie), "age", "work") == [
        (tie, (tie + 3) // 6 / 10) for tie in ties
    ]


def test_views_with_different_names_are_isolated(spark, summary):
    report_through_sql(summary.where("sex = 'male'"), "men")
    report_through_sql(summary.where("sex = 'female'"), "women's days")
    assert collect_sorted_rows(spark.sql(build_report_sql("men"))) == [
        row for row in EXPECTED_REPORT if row[1] == "male"
    ]
    assert collect_sorted_rows(spark.sql(build_report_sql("women's days"))) == [
        row for row in EXPECTED_REPORT if row[1] == "female"
    ]


def test_rows_with_missing_hours_are_quarantined(summary, tmp_path):
    result = quarantine_incomplete_records(
        summary.select(summary.columns[::-1]), str(tmp_path / "records"), "tucaseid"
    )

    assert result.rejected_count == 1
    assert collect_sorted_rows(result.rejected, "tucaseid") == [(7,)]
    assert (
        result.accepted.drop("tucaseid").schema
        == typed_report(result.accepted).schema
        == RECORD_SCHEMA
    )
    assert collect_report(result.accepted)[-1] == DayRecord(
        "working", "male", "young", 9.0, 8.5, 6.5
    )


def test_as_records_raises_on_null_values(summary):
    with pytest.raises(Exception, match="'primary_needs' is null"):
        as_records(summary).collect()


def test_as_records_raises_on_missing_column_or_wrong_type(summary):
    with pytest.raises(SchemaMismatchError, match="'work' is missing"):
        as_records(summary.drop("work"))
    with pytest.raises(SchemaMismatchError, match="'work' must be one double, not int"):
        as_records(summary.withColumn("work", F.lit(1)))


def test_grand_total_is_the_mean_over_rows(summary):
    total = report_with_margins(summary).where(
        "working = 'all' AND sex = 'all' AND age = 'all'"
    )
    assert collect_sorted_rows(total, "diary_rows", "primary_needs", "work") == [
        (6, 9.7, 2.3)
    ]


def test_days_with_most_work_breaks_ties_by_id(spark):
    diaries = [
        make_diary(case_id, t050101=minutes)
        for case_id, minutes in [(3, 60), (3, 60), (2, 60), (9, 61), (1, None)]
    ]
    top_rows = days_with_most_work(frame(spark, "diaries", diaries)).collect()
    assert [(row.row_no, row.tucaseid) for row in top_rows] == [(1, 9), (2, 2), (3, 3)]


def test_rewriting_a_year_overwrites_only_that_year(spark, tmp_path):
    totals = YearlyTotals(spark, str(tmp_path))
    totals.store(frame(spark, "diaries", [make_diary(1, tuyear=2021, t050101=600)]))
    totals.store(frame(spark, "diaries", [make_diary(2, tuyear=2020, t050101=60)]))
    totals.store(
        frame(
            spark,
            "diaries",
            [make_diary(case_id, tuyear=2021, t050101=240) for case_id in (1, 3)],
        )
    )

    assert collect_sorted_rows(
        totals.cumulative_report(), "through_year", "diary_rows", "work"
    ) == [(2020, 1, 1.0), (2021, 3, 3.0)]


def test_change_is_decomposed_into_composition_and_behavior_effects(spark):
    # Women's share of diaries rises from 50% to 75%, and their work time from 2 to 4 hours. Men stay at 8 hours.
    before = [make_diary(1, t050101=480), make_diary(2, tesex=2, t050101=120)]
    after = [
        make_diary(3, tuyear=2021, t050101=480),
        *[make_diary(4 + n, tuyear=2021, tesex=2, t050101=240) for n in range(3)],
    ]
    changes = decompose_changes(frame(spark, "diaries", before + after)).where(
        "activity_class = 'work'"
    )

    assert collect_sorted_rows(changes) == [(2021, "work", 5.0, 0.0, -1.25, 1.25)]
