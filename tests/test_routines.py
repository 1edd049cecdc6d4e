"""Validate sleep, leisure spells, work locations, recall indicators and edited timelines against hand-computed values."""

from datetime import datetime, timedelta

import pytest

from daytally.plans.episodes.editing import write_timelines
from daytally.plans.episodes.routines import (
    summarize_leisure_spells,
    find_main_sleep_periods,
    compute_mean_sleep_times,
    summarize_work_by_place,
)
from daytally.plans.quality.recall import recall_indicators
from tests.comparing import collect_sorted_rows
from tests.made_up import make_diary, frame

MIDNIGHT = datetime(2021, 3, 13)
SLEEP = "t010101"
SLEEPLESS = "t010102"
WORK = "t050101"
MEAL = "t110101"
TELEVISION = "t120303"
SPORT = "t130124"


def episodes(spark, *specs: tuple):
    """Build episodes from (case_id, code, start hour, end hour[, place]) tuples. Hour 28 is 04:00 the next day."""
    rows = [
        {
            "episode_id": episode_id,
            "tucaseid": case_id,
            "activity_code": code,
            "started_at": start and MIDNIGHT + timedelta(hours=start),
            "duration_min": round(60 * (end - (start or 0))),
            "place": next(iter(place), None),
        }
        for episode_id, (case_id, code, start, end, *place) in enumerate(specs, 1)
    ]
    return frame(spark, "episodes", rows + rows[:1])


def test_finds_main_sleep_period_per_respondent(spark):
    episodes_df = episodes(
        spark,
        *[
            (1, SLEEP, 4, 7),
            (1, SLEEPLESS, 7, 8),
            (1, SLEEP, 13, 15),
            (1, SLEEP, 23, 28),
        ],
        *[(2, SLEEP, 23, 31)],
        *[(3, WORK, 4, 7), (3, SLEEP, 8, 15)],
        *[(4, SLEEP, 4.25, 6), (4, SLEEP, 22, 25), (4, SLEEP, 25.5, 27.75)],
        *[(5, SLEEP, 4, 28), (6, WORK, 9, 17)],
    )
    hours = {
        case_id: tuple((4 + minute / 60) % 24 for minute in minutes)
        for case_id, *minutes in find_main_sleep_periods(episodes_df).collect()
    }

    assert hours == {1: (23, 7), 2: (23, 7), 3: (8, 15), 4: (22, 6)}


def test_mean_bedtime_handles_midnight_wraparound(spark):
    episodes_df = episodes(
        spark, (1, SLEEP, 23, 30), (2, SLEEP, 26, 32), (3, WORK, 9, 17)
    )
    (group,) = compute_mean_sleep_times(
        episodes_df,
        frame(spark, "diaries", [make_diary(case_id) for case_id in (1, 2, 3, 4)]),
    ).collect()

    assert group[3:] == (3, 1, pytest.approx(7), pytest.approx(0.5))


def test_leisure_spells_merge_adjacent_episodes(spark):
    first_respondent = [
        (1, TELEVISION, 8, 9),
        (1, SPORT, 9, 11),
        (1, WORK, 11, 12),
        (1, SPORT, 12, 13),
    ]
    episodes_df = episodes(spark, *first_respondent, (2, SPORT, 6, 8))
    spells = summarize_leisure_spells(
        episodes_df,
        frame(spark, "diaries", [make_diary(1), make_diary(2), make_diary(3)]),
    )

    assert collect_sorted_rows(spells) == [
        ("working", "male", True, 2, 1.5, 120.0, 150.0)
    ]


def test_work_minutes_are_aggregated_by_place(spark):
    work_episodes = [
        (1, WORK, 8, 12, " Home"),
        (2, WORK, 8, 9, "home"),
        (1, WORK, 12, 14, "car"),
        (2, WORK, 9, 10),
    ]
    assert collect_sorted_rows(
        summarize_work_by_place(
            episodes(spark, *work_episodes, (1, SPORT, 15, 16, "home"))
        )
    ) == [
        (2021, "elsewhere", 1, 120, 0.25),
        (2021, "home", 2, 300, 0.625),
        (2021, "unknown", 1, 60, 0.125),
    ]


def test_recall_indicators_detect_low_quality_diaries(spark):
    high_quality = [
        (1, SLEEP, 4, 7.25),
        (1, MEAL, 7.25, 8),
        (1, WORK, 8, 16),
        (1, None, 16, 16.25),
        (1, SPORT, 16.25, 17),
    ]
    low_quality = [(2, SLEEPLESS, 4, 8), (2, WORK, 8, 20), (2, "x", 20, 28)]
    indicators = recall_indicators(episodes(spark, *high_quality, *low_quality))

    assert collect_sorted_rows(indicators) == [(2021, 2, 4.0, 0.5, 0.5, 0.5, 0.25, 0.5)]


def test_edited_timeline_resolves_overlaps_and_fills_short_gaps(spark, tmp_path):
    valid_episodes = [
        (1, WORK, 4.25, 12),
        (1, SPORT, 8, 8.5),
        (1, MEAL, 8, 9),
        (1, SPORT, 12.25, 20),
        (1, SLEEP, 20.5, 30),
    ]
    episodes_df = episodes(
        spark, *valid_episodes, (1, MEAL, 28, 29), (1, MEAL, None, 1), (2, MEAL, 9, 9)
    )
    timelines, rejected, rejected_count = write_timelines(
        episodes_df, str(tmp_path / "edited")
    )

    assert collect_sorted_rows(
        timelines, "segment_no", "segment_minutes", "episode_id"
    ) == [
        *[(1, 15, None), (2, 225, 1), (3, 60, 3), (4, 195, 1)],
        *[(5, 465, 4), (6, 30, None), (7, 450, 5)],
    ]
    expected_reasons = [
        (2, "no_minute_kept"),
        (6, "no_minute_kept"),
        (7, "no_start"),
        (8, "bad_duration"),
    ]
    assert (collect_sorted_rows(rejected, "episode_id", "reason"), rejected_count) == (
        expected_reasons,
        4,
    )
