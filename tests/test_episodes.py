"""Tests for episode timelines, retired code resolution and sketch accuracy against exact results."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from daytally.plans.episodes.lengths import QUANTILES, approx_episode_quantiles
from daytally.plans.episodes.reach import ReachSketches, approx_activity_reach
from daytally.plans.episodes.retired_codes import resolve_code_book
from daytally.plans.episodes.timeline import find_gaps_and_overlaps, merge_into_spells
from daytally.plans.episodes.wide_table import is_placed, reconcile, write_wide_table
from daytally.sources.tables import read_table
from tests.comparing import collect_sorted_rows, run_sql
from tests.made_up import ACTIVITY_CODES, frame

EVENING = datetime(2021, 3, 13, 22)


def create_episodes_df(spark, *intervals: tuple[int, int]):
    rows = [
        {
            "episode_id": episode_id,
            "tucaseid": 1,
            "started_at": EVENING + timedelta(minutes=offset_min),
            "duration_min": duration_min,
        }
        for episode_id, (offset_min, duration_min) in enumerate(intervals, 1)
    ]
    return frame(spark, "episodes", rows + rows[:1])


def test_gaps_and_overlaps_use_max_previous_end_time(spark):
    episodes_df = create_episodes_df(
        spark, (0, 600), (60, 30), (590, 30), (620, 10), (700, 10)
    )
    anomalies = collect_sorted_rows(
        find_gaps_and_overlaps(episodes_df).drop("tucaseid")
    )
    assert anomalies == [(2, "overlap", 30), (3, "overlap", 10), (5, "gap", 70)]


def test_spells_span_midnight_and_split_on_gaps(spark):
    spells_df = merge_into_spells(
        create_episodes_df(spark, (0, 400), (10, 10), (400, 20), (421, 5))
    ).drop("tucaseid")
    assert collect_sorted_rows(spells_df) == [
        (1, EVENING, 420, 3),
        (2, EVENING + timedelta(minutes=421), 5, 1),
    ]


def test_code_resolution_handles_long_chains_missing_codes_and_cycles(spark):
    successors = {f"c{step}": f"c{step + 1}" for step in range(40)}
    successors |= {
        "c40": None,
        "self": "self",
        "into": "self",
        "far": "near",
        "near": "missing",
    }
    code_book = [
        {"activity_code": code, "replaced_by": successor}
        for code, successor in successors.items()
    ]

    resolved = {
        code: tuple(rest)
        for code, *rest in resolve_code_book(
            frame(spark, "activity_codes", code_book)
        ).collect()
    }

    assert resolved == {
        **{f"c{step}": ("resolved", "c40", 40 - step) for step in range(41)},
        **dict.fromkeys(["self", "into"], ("loop", None, None)),
        **dict.fromkeys(["far", "near"], ("unknown", None, None)),
    }


def test_wide_table_reconciles_with_source_episodes(spark, odd_dir, tmp_path):
    episodes_df = read_table(spark, odd_dir, "episodes")
    wide_df, _, unplaced_count = write_wide_table(
        episodes_df, ACTIVITY_CODES, str(tmp_path / "wide")
    )

    assert reconcile(wide_df, episodes_df.where(is_placed(ACTIVITY_CODES))).count() == 0
    assert (
        sum(row.placed_episodes for row in wide_df.collect()) + unplaced_count
        == episodes_df.distinct().count()
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approximate_quantile_rank_error_is_within_half_a_percent(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    episodes_pdf = run_sql(
        data_dir,
        "SELECT DISTINCT * FROM episodes WHERE duration_min BETWEEN 1 AND 1440",
    ).to_pandas()
    durations_by_code = {
        code: group.to_numpy()
        for code, group in episodes_pdf.groupby("activity_code").duration_min
    }

    rows = approx_episode_quantiles(spark, data_dir).collect()

    assert {row.activity_code: row.episode_count for row in rows} == {
        code: len(d) for code, d in durations_by_code.items()
    }
    for row in rows:
        durations = durations_by_code[row.activity_code]
        for name, probability in QUANTILES.items():
            assert row[name] in durations
            assert (durations < row[name]).sum() <= (probability + 0.005) * len(
                durations
            ) + 1
            assert (durations <= row[name]).sum() >= (probability - 0.005) * len(
                durations
            ) - 1


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_estimated_reach_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    episodes_pdf = run_sql(
        data_dir, "FROM episodes WHERE regexp_full_match(activity_code, 't[0-9]{6}')"
    ).to_pandas()
    exact_counts = {}
    for prefix_length in (3, 5, 7):
        exact_counts |= (
            episodes_pdf.groupby(episodes_pdf.activity_code.str[:prefix_length])
            .tucaseid.nunique()
            .to_dict()
        )

    estimates = dict(
        collect_sorted_rows(
            approx_activity_reach(spark, data_dir), "code_prefix", "respondents"
        )
    )

    assert estimates.keys() == exact_counts.keys()
    np.testing.assert_allclose(
        [estimates[prefix] for prefix in exact_counts],
        list(exact_counts.values()),
        rtol=0.05,
    )


def test_sketches_deduplicate_respondents_across_batches_and_codes(spark, tmp_path):
    sketches = ReachSketches(spark, str(tmp_path))
    for case_ids, code in (
        ([1, 2], "t010101"),
        ([2, 3], "t010102"),
        ([1, 2], "t010101"),
    ):
        sketches.add(
            frame(
                spark,
                "episodes",
                [{"tucaseid": case_id, "activity_code": code} for case_id in case_ids],
            )
        )

    assert collect_sorted_rows(sketches.estimates()) == [
        ("t01", 1, 3),
        ("t0101", 2, 3),
        ("t010101", 3, 2),
        ("t010102", 3, 2),
    ]
