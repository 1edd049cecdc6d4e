"""Tests for activity column classification and diary summarization."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daytally.functions.activities import (
    CLASSES,
    SchemaMismatchError,
    classify_code,
    class_of_name,
    classify_columns,
    is_in_class,
)
from daytally.operators.summary import summarize
from daytally.sources.tables import diary_columns
from tests.comparing import collect_sorted_rows
from tests.made_up import make_diary, frame

COLUMNS_BY_CLASS = {
    "primary_needs": ["t010101", "t030101", "t110101", "t180101", "t180399"],
    "work": ["t050101", "t1805", "t180589"],
    "other": ["t020101", "t160101", "t180280", "t181201"],
    "unclassified": ["T010101", "t170101", "t500101", "teage", "tucaseid", "xt010101"],
}


def test_column_names_and_activity_codes_are_classified_consistently(spark):
    expected = sorted(
        (name, label) for label, names in COLUMNS_BY_CLASS.items() for name in names
    )
    codes = spark.createDataFrame(expected, "code string, label string")

    assert [(name, class_of_name(name)) for name, _ in expected] == expected
    assert (
        collect_sorted_rows(codes.withColumn("label", classify_code(F.col("code"))))
        == expected
    )
    for label in CLASSES:
        assert [
            code
            for code, _ in collect_sorted_rows(
                codes.where(is_in_class(F.col("code"), label))
            )
        ] == COLUMNS_BY_CLASS[label]


def test_column_counts_per_class_in_full_schema(spark, small_dir):
    counts = {
        label: len(names)
        for label, names in classify_columns(diary_columns(spark, small_dir)).items()
    }
    assert counts == {"primary_needs": 55, "work": 23, "other": 346, "unclassified": 31}


@pytest.mark.parametrize(
    "answer, label, expected",
    [
        (
            "telfs",
            "working",
            {
                -1: "not working",
                0: "not working",
                1: "working",
                2: "working",
                3: "not working",
            },
        ),
        ("tesex", "sex", {1: "male", 2: "female", 3: "female", None: "female"}),
        (
            "teage",
            "age",
            {
                14: "elder",
                15: "young",
                22: "young",
                23: "active",
                55: "active",
                56: "elder",
            },
        ),
        ("teage", "age", {None: "elder"}),
    ],
)
def test_demographic_labels_at_boundary_values(spark, answer, label, expected):
    diaries = frame(
        spark, "diaries", [make_diary(1, **{answer: value}) for value in expected]
    )
    assert (
        dict(collect_sorted_rows(summarize(diaries, answer), answer, label)) == expected
    )


def test_summary_includes_only_labor_force_respondents(spark):
    diaries = frame(
        spark,
        "diaries",
        [make_diary(1, telfs=status) for status in (-1, 0, 4, 5, 9, None)],
    )
    assert collect_sorted_rows(summarize(diaries, "telfs"), "telfs") == [
        (-1,),
        (0,),
        (4,),
    ]


def test_null_propagates_only_to_its_own_class_total(spark):
    diaries = frame(
        spark,
        "diaries",
        [make_diary(1, t010101=None, t180501=90, t020101=-30, t500101=None)],
    )
    assert collect_sorted_rows(summarize(diaries)) == [
        ("working", "male", "active", None, 1.5, -0.5)
    ]


def test_sums_do_not_overflow_int32(spark):
    diaries = frame(
        spark, "diaries", [make_diary(1, t050101=2**31 - 1, t050201=2**31 - 1)]
    )
    assert summarize(diaries).first().work == (2**32 - 2) / 60


def test_summarizes_class_with_thousands_of_columns(spark):
    other_columns = {f"t12{i:04}": i for i in range(2000)}
    diaries = spark.createDataFrame(
        pa.Table.from_pylist([make_diary(1, **other_columns)])
    )
    assert summarize(diaries).first().other == sum(range(2000)) / 60


@pytest.mark.parametrize(
    "damage, message",
    [
        (
            lambda diaries: diaries.drop("t050101", "t050201", "t180501"),
            "no column for class 'work'",
        ),
        (lambda diaries: diaries.drop("tesex"), "tesex"),
        (lambda diaries: diaries.withColumn("t020101", F.lit("ten")), "t020101"),
    ],
)
def test_invalid_schema_fails_before_execution(spark, damage, message):
    with pytest.raises(SchemaMismatchError, match=message):
        summarize(damage(frame(spark, "diaries", [make_diary(1)])))
