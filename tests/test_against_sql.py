"""Compare each job with an independent DuckDB reference query on full-width, edge-case, skewed and empty tables."""

import pytest

from daytally.jobs import discover_jobs
from tests.comparing import assert_matches_sql
from tests.statements import SQL_BY_JOB

# Jobs that switch to a different plan for skewed keys or large lookup tables.
AQE_JOBS = """
    activity_transitions codebook_violations conflicting_deliveries csv_load_by_year custom_scheme_report
    delivery_drift edited_day_timelines report_from_partials unpaid_work_value withdrawal_erasure
    episode_gaps_overlaps episode_length_outliers episode_reconciliation episodes_to_diaries hours_percentiles
    leisure_fragmentation matched_leisure_gap mixed_layout_report rake_weights report_incremental_refresh
    retired_code_resolution sleep_schedule stream_completed_days summary_history time_of_day_profile
    time_with_companions work_spells
""".split()

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_full_width_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_edge_case_tables(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("name", AQE_JOBS)
def test_skew_handling_plans_match_sql(spark, odd_dir, tight_limits, name):
    job = discover_jobs()[name]
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", discover_jobs().values(), ids=discover_jobs())
def test_handles_empty_tables(spark, empty_dir, job):
    result_df = job(spark, empty_dir)
    if job in SQL_BY_JOB:
        assert_matches_sql(result_df, empty_dir, SQL_BY_JOB[job])
    else:
        assert all(not value for row in result_df.collect() for value in row)
