"""Tests for sampling, confidence intervals, regression and imputation against reference results and ground truth."""

import math
import random

import numpy as np
import pytest

from daytally.functions.activities import CLASSES
from daytally.functions.respondents import GROUP
from daytally.operators.summary import summarize
from daytally.plans.duckdb_sql import RESPONDENT_SUMMARY_SQL
from daytally.plans.estimation.imputation import (
    IMPUTATIONS,
    impute_summaries,
    multiple_imputation_report,
    pool_reports,
)
from daytally.plans.estimation.leisure import leisure_regression, regress_leisure
from daytally.plans.estimation.sampling import bootstrap_means, draw_stratified
from daytally.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import make_diary, frame

parametrize_datasets = pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])


def load_respondents(data_dir: str):
    return run_sql(data_dir, f"FROM {RESPONDENT_SUMMARY_SQL}").to_pandas()


@parametrize_datasets
def test_stratified_sample_draws_ten_percent_uniformly_per_stratum(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sample_pdf = draw_stratified(read_table(spark, data_dir, "diaries")).toPandas()

    assert sample_pdf.tucaseid.is_unique
    for stratum_key, stratum in load_respondents(data_dir).groupby(list(GROUP)):
        stratum_sample = sample_pdf.groupby(list(GROUP)).get_group(stratum_key)
        assert len(stratum_sample) == math.ceil(len(stratum) / 10)
        assert (
            stratum_sample.tucaseid.isin(stratum.tucaseid).all()
            and (stratum_sample.group_size == len(stratum)).all()
        )
        assert stratum_sample.expansion.sum() == pytest.approx(len(stratum))
        assert abs(
            (stratum_sample.tucaseid < stratum.tucaseid.median()).mean() - 0.5
        ) <= 2.5 / math.sqrt(len(stratum_sample))


@pytest.mark.parametrize("draw", [draw_stratified, bootstrap_means])
def test_sampling_depends_on_seed_but_not_row_order(spark, odd_dir, draw):
    diaries_df = read_table(spark, odd_dir, "diaries")
    baseline_df = draw(diaries_df)

    assert_same_table(
        draw(diaries_df.repartition(5, "t010101")).toArrow(), baseline_df.toArrow()
    )
    assert collect_sorted_rows(draw(diaries_df, seed=2)) != collect_sorted_rows(
        baseline_df
    )


def test_bootstrap_intervals_match_normal_approximation_regardless_of_group_row_limit(
    spark, medium_dir
):
    session = spark.newSession()
    session.conf.set("spark.daytally.maxGroupRows", "300")
    groups = load_respondents(medium_dir).groupby(list(GROUP))

    rows = bootstrap_means(read_table(session, medium_dir, "diaries")).collect()

    assert sorted(rows) == sorted(
        bootstrap_means(
            read_table(spark, medium_dir, "diaries").repartition(2)
        ).collect()
    )
    assert len(rows) == len(groups) * len(CLASSES)
    for row in rows:
        hours = groups.get_group(row[:3])[f"{row.activity_class}_min"].dropna() / 60
        assert (row.respondents, row.mean_hours) == (
            len(hours),
            pytest.approx(hours.mean()),
        )
        if (hours != hours.mode()[0]).sum() >= 100:
            assert row.low_hours == pytest.approx(
                hours.mean() - 1.96 * hours.sem(), abs=hours.sem() / 2
            )
            assert row.high_hours == pytest.approx(
                hours.mean() + 1.96 * hours.sem(), abs=hours.sem() / 2
            )


@parametrize_datasets
def test_regression_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    respondents_pdf = load_respondents(data_dir).dropna(
        subset=["other_min", "teage", "trchildnum", "tudiaryday"]
    )
    terms = {
        "intercept": np.ones(len(respondents_pdf)),
        "working": respondents_pdf.working == "working",
        "male": respondents_pdf.sex == "male",
        "age": respondents_pdf.teage,
        "age_squared": respondents_pdf.teage**2,
        "children": respondents_pdf.trchildnum,
        "weekend": respondents_pdf.tudiaryday.isin([1, 7]),
    }
    design_matrix = np.column_stack(list(terms.values())).astype(float)
    coefficients, (rss,), _, _ = np.linalg.lstsq(
        design_matrix, respondents_pdf.other_min / 60
    )
    std_errors = np.sqrt(
        rss
        / (len(respondents_pdf) - len(terms))
        * np.linalg.inv(design_matrix.T @ design_matrix).diagonal()
    )

    estimates = {
        term: values for term, *values in leisure_regression(spark, data_dir).collect()
    }

    for term, coefficient, std_error in zip(terms, coefficients, std_errors):
        assert estimates[term] == pytest.approx(
            [coefficient, std_error, len(respondents_pdf)], rel=1e-8
        )


def test_regression_returns_no_rows_for_collinear_terms(spark):
    diaries = [
        make_diary(
            n,
            telfs=1 + n % 2 * 2,
            tesex=1 + n % 2,
            teage=n,
            trchildnum=n % 3,
            tudiaryday=1 + n % 7,
            t020101=n * n,
        )
        for n in range(40)
    ]
    assert regress_leisure(frame(spark, "diaries", diaries)).count() == 0


def make_mixed_employment_diaries() -> list[dict]:
    rng, diaries = random.Random(3), []
    for case_id in range(600):
        is_employed = case_id % 2 == 0
        sleep_min = rng.randrange(420, 600)
        work_min = rng.randrange(400, 560) if is_employed else 0
        diaries.append(
            make_diary(
                case_id,
                telfs=1 if is_employed else 3,
                t010101=sleep_min,
                t050101=work_min,
                t120303=1440 - sleep_min - work_min,
            )
        )
    return diaries


def test_complete_diaries_have_no_imputation_variance(spark):
    diaries = make_mixed_employment_diaries()
    work_hours = (
        np.array([diary["t050101"] for diary in diaries if diary["telfs"] == 1]) / 60
    )

    report_df = pool_reports(impute_summaries(frame(spark, "diaries", diaries)))
    row = report_df.where("working = 'working' AND activity_class = 'work'").first()

    assert (
        row.respondents,
        row.imputed_respondents,
        row.imputation_share,
    ) == pytest.approx((300, 0, 0))
    assert (row.mean_hours, row.standard_error) == pytest.approx(
        (work_hours.mean(), work_hours.std(ddof=1) / math.sqrt(300))
    )


def test_imputation_recovers_masked_responses_and_minutes(spark):
    diaries = make_mixed_employment_diaries()
    null_masks = (
        [{"telfs": None}] * 60
        + [{"t010101": None}] * 60
        + [{"t050101": None, "t120303": None}] * 60
        + [{}] * 420
    )
    ground_truth_pdf = summarize(
        frame(spark, "diaries", diaries), "tucaseid"
    ).toPandas()

    summaries_df = impute_summaries(
        frame(
            spark, "diaries", [diary | mask for diary, mask in zip(diaries, null_masks)]
        )
    )
    imputed_pdf = summaries_df.toPandas().merge(
        ground_truth_pdf, on="tucaseid", suffixes=("", "_true")
    )

    assert len(imputed_pdf) == IMPUTATIONS * len(diaries)
    assert imputed_pdf.was_imputed.equals(imputed_pdf.tucaseid < 180)
    assert (imputed_pdf.working == imputed_pdf.working_true)[
        imputed_pdf.tucaseid < 60
    ].mean() > 0.95
    np.testing.assert_allclose(
        imputed_pdf.primary_needs, imputed_pdf.primary_needs_true
    )
    np.testing.assert_allclose(imputed_pdf[list(CLASSES)].sum(axis=1), 24)
    multi_null_groups = imputed_pdf[imputed_pdf.tucaseid.between(120, 179)].groupby(
        "working"
    )
    np.testing.assert_allclose(
        multi_null_groups.work.mean(), multi_null_groups.work_true.mean(), atol=0.75
    )
    assert (
        pool_reports(summaries_df)
        .where("working = 'working' AND activity_class = 'work'")
        .first()
        .imputation_share
        > 0
    )


def test_imputation_handles_edge_case_diaries(spark, odd_dir):
    report_pdf = multiple_imputation_report(spark, odd_dir).toPandas()

    assert len(report_pdf) == 36 and report_pdf.notna().all(axis=None)
    assert report_pdf.imputation_share.between(0, 1).all()
    assert report_pdf.respondents.sum() / len(CLASSES) > len(load_respondents(odd_dir))
