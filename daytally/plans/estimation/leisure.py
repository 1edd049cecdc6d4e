"""Covariate-adjusted analysis of leisure time using exact matching and regression."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.means import minutes_sql, zero_within_tolerance
from daytally.functions.respondents import GROUP, is_employed, is_male, is_weekend
from daytally.operators.moments import Moments, compute_moments
from daytally.operators.rows import filter_without_pushdown
from daytally.operators.skew import lookup_join
from daytally.operators.summary import summarize_respondents
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table, create_literal_df

MATCH_KEYS = ("tesex", "teage", "peeduca", "tudiaryday")
# Terms count as linearly dependent if their correlation matrix has an eigenvalue below this.
DEPENDENCE_TOLERANCE = 1e-12


def _select_complete_cases(
    diaries: DataFrame, required_cols: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Select labor force respondents with non-null leisure hours (`other`) and no nulls in `required_cols`."""
    respondents = summarize_respondents(
        diaries.dropna(subset=list(required_cols)),
        *required_cols,
        *extra_cols,
        classes=["other"]
    )
    return filter_without_pushdown(respondents, F.col("other").isNotNull())


def match_unemployed(diaries: DataFrame) -> DataFrame:
    """Compare each unemployed respondent's leisure with the mean of employed respondents with the same `MATCH_KEYS`.

    Employed respondents are aggregated first to avoid a many-to-many join.
    """
    respondents = materialize(
        _select_complete_cases(diaries, MATCH_KEYS, "telfs").drop(*GROUP)
    )
    employed_means = (
        respondents.where(is_employed())
        .groupBy(*MATCH_KEYS)
        .agg(F.count("*").alias("match_count"), F.avg("other").alias("matched_hours"))
    )
    return lookup_join(
        respondents.where(~is_employed()), employed_means, MATCH_KEYS, "left"
    ).select(
        "tucaseid",
        F.col("other").alias("leisure_hours"),
        F.coalesce("match_count", F.lit(0)).alias("match_count"),
        "matched_hours",
        zero_within_tolerance(F.col("other") - F.col("matched_hours")).alias(
            "gap_hours"
        ),
    )


def regress_leisure(diaries: DataFrame) -> DataFrame:
    """Fit an OLS regression of leisure hours on employment, sex, age, children and a weekend indicator.

    Returns no rows if the terms are linearly dependent or there are no more respondents than terms.
    """

    def to_indicator(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    terms = {
        "working": to_indicator(is_employed()),
        "male": to_indicator(is_male()),
        "age": F.col("teage"),
        "age_squared": F.col("teage").cast("double") * F.col("teage"),
        "children": F.col("trchildnum"),
        "weekend": to_indicator(is_weekend()),
    }
    respondents = _select_complete_cases(
        diaries, ("teage", "trchildnum", "tudiaryday"), "telfs", "tesex"
    )
    design = respondents.withColumns({**terms, "minutes": F.expr(minutes_sql("other"))})
    moments = compute_moments(design, [*terms, "minutes"])
    rows = [
        (term, coefficient / 60, standard_error / 60, moments.count)
        for term, (coefficient, standard_error) in zip(
            ["intercept", *terms], fit_least_squares(moments)
        )
    ]
    schema = (
        "term string, coefficient double, standard_error double, respondents bigint"
    )
    return create_literal_df(diaries.sparkSession, rows, schema)


def fit_least_squares(moments: Moments) -> list[tuple[float, float]]:
    """Return (coefficient, classical standard error) for the intercept and each term. The last column is the response."""
    scatter = moments.scatter[:-1, :-1]
    cross_products = moments.scatter[:-1, -1]
    means = moments.means[:-1]
    degrees_of_freedom = moments.count - len(means) - 1
    scales = np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal()))
    if (
        degrees_of_freedom <= 0
        or not scales.all()
        or np.linalg.eigvalsh(scatter / scales)[0] < DEPENDENCE_TOLERANCE
    ):
        return []
    inverse = np.linalg.inv(scatter / scales) / scales
    slopes = inverse @ cross_products
    residual_variance = (
        max(moments.scatter[-1, -1] - slopes @ cross_products, 0.0) / degrees_of_freedom
    )
    coefficients = [moments.means[-1] - slopes @ means, *slopes]
    variance_factors = np.array(
        [1 / moments.count + means @ inverse @ means, *inverse.diagonal()]
    )
    return list(zip(coefficients, np.sqrt(residual_variance * variance_factors)))


def matched_leisure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leisure of unemployed and employed respondents matched on sex, age, education and day of week."""
    return match_unemployed(read_table(spark, data_dir, "diaries"))


def leisure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress leisure hours on employment, sex, age, children and a weekend indicator."""
    return regress_leisure(read_table(spark, data_dir, "diaries"))
