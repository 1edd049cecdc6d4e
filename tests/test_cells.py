"""Tests for converting the wide table to sparse cells and back."""

import re

import pytest

from daytally.operators.cells import to_sparse_days, to_wide_days
from tests.comparing import collect_sorted_rows
from tests.made_up import ACTIVITY_CODES, make_diary, frame

EDGE_CASE_DIARIES = [
    make_diary(1),
    make_diary(2, **dict.fromkeys(ACTIVITY_CODES)),
    make_diary(3, **dict.fromkeys(ACTIVITY_CODES, -1)),
    make_diary(4, **{ACTIVITY_CODES[0]: 5}),
    make_diary(4, **{ACTIVITY_CODES[0]: 5}),
    make_diary(4, **{ACTIVITY_CODES[-1]: None}),
    make_diary(None, **{ACTIVITY_CODES[3]: None, ACTIVITY_CODES[4]: 7}),
]


def create_typed_minutes_df(spark, dtype: str, rows: list[dict]):
    return frame(spark, "diaries", rows).selectExpr(
        "tucaseid", *[f"{dtype}({code}) AS {code}" for code in ACTIVITY_CODES]
    )


@pytest.mark.parametrize("kind", ["int", "bigint", "double"])
@pytest.mark.parametrize("days", [EDGE_CASE_DIARIES, []], ids=["odd", "empty"])
def test_sparse_round_trip_only_drops_duplicates(spark, kind, days):
    diaries_df = create_typed_minutes_df(spark, kind, days)
    wide_df = to_wide_days(to_sparse_days(diaries_df, ACTIVITY_CODES), ACTIVITY_CODES)

    assert wide_df.dtypes == diaries_df.dtypes
    assert collect_sorted_rows(wide_df) == collect_sorted_rows(diaries_df.distinct())


def test_plans_avoid_lambdas_and_casts_on_zeros(spark, capsys):
    sparse_df = to_sparse_days(
        create_typed_minutes_df(spark, "bigint", EDGE_CASE_DIARIES).localCheckpoint(),
        ACTIVITY_CODES,
    )

    sparse_df.explain()
    assert "lambda" not in capsys.readouterr().out
    to_wide_days(sparse_df, ACTIVITY_CODES).explain()
    assert not re.search(
        r"cast\(array_repeat|as (array<)+bigint", capsys.readouterr().out
    )
