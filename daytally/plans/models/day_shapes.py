"""Clustering, PCA and nearest-neighbour search on diary days, represented as vectors of hours per activity category."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from daytally.functions.activities import CATEGORY_LENGTH, activity_columns
from daytally.functions.wide import quoted, row_sum
from daytally.operators.kmeans import Clusters, fit_kmeans
from daytally.operators.moments import compute_moments
from daytally.operators.neighbors import nearest_neighbors
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table, create_literal_df

DAY_TYPES = 6
SEED = 1
COMPONENTS = 3
NEIGHBORS = 5
# Upper bounds on the distance to the fifth returned neighbour, as multiples of the distance to the true fifth nearest.
# The first was measured to hold for at least 95% of respondents; the second holds for all of them.
NEIGHBOR_APPROXIMATION_FACTORS = (1.2, 4.0)


def category_columns(column_names: Iterable[str]) -> dict[str, list[str]]:
    """Group the activity columns by category, in ascending order."""
    categories: dict[str, list[str]] = {}
    for code in activity_columns(column_names):
        categories.setdefault(code[:CATEGORY_LENGTH], []).append(code)
    return categories


def category_minutes(diaries: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per respondent with `keep_cols` and minutes per category. Null and negative cells count as 0."""
    sums = [
        row_sum([f"greatest({quoted(code)}, 0L)" for code in codes]).alias(category)
        for category, codes in category_columns(diaries.columns).items()
    ]
    return diaries.select("tucaseid", *keep_cols, *sums).distinct()


def day_vectors(diaries: DataFrame) -> DataFrame:
    """Return each respondent's `id` and feature `vector` of hours per category."""
    hours_sql = ", ".join(
        f"{category} / 60" for category in category_columns(diaries.columns)
    )
    return category_minutes(diaries).selectExpr(
        "cast(tucaseid AS bigint) AS id", f"array({hours_sql}) AS vector"
    )


class DayTypes:
    """K-means clustering of diary days by hours per activity category."""

    def __init__(
        self, diaries: DataFrame, type_count: int = DAY_TYPES, seed: int = SEED
    ):
        self._categories = list(category_columns(diaries.columns))
        self._days = materialize(day_vectors(diaries))
        self.clusters: Clusters = fit_kmeans(self._days, type_count, seed)

    def members(self) -> DataFrame:
        """Return each respondent's `cluster_no` and `distance` to the cluster centroid."""
        return self.clusters.assign(self._days).withColumnRenamed("id", "tucaseid")

    def profiles(self) -> DataFrame:
        """Return each cluster's size and mean hours per category."""
        rows = [
            (cluster_no, int(size), category, hours)
            for cluster_no, (size, centroid) in enumerate(
                zip(self.clusters.sizes, self.clusters.means)
            )
            for category, hours in zip(self._categories, centroid)
        ]
        schema = (
            "cluster_no int, respondents bigint, category string, mean_hours double"
        )
        return create_literal_df(self._days.sparkSession, rows, schema)


def principal_components(
    diaries: DataFrame, component_count: int = COMPONENTS
) -> DataFrame:
    """Return the loadings of the top `component_count` principal components, or no rows if all days are identical.

    Each component is signed so that its largest-magnitude loading is positive, with ties broken by the lowest category.
    """
    categories = list(category_columns(diaries.columns))
    moments = compute_moments(category_minutes(diaries), categories)
    rows = []
    if moments.scatter.any():
        covariance = moments.scatter / (moments.count - 1) / 60**2
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component_no, (variance, component) in enumerate(
            zip(eigenvalues[::-1][:component_count].clip(0), eigenvectors.T[::-1]), 1
        ):
            top_loading = component[
                np.isclose(
                    np.abs(component), np.abs(component).max(), rtol=0, atol=1e-12
                ).argmax()
            ]
            variance_share = variance / covariance.trace()
            loadings = component * np.sign(top_loading) + 0.0
            rows += [
                (component_no, category, loading, variance, variance_share)
                for category, loading in zip(categories, loadings)
            ]
    schema = "component_no int, category string, loading double, component_variance double, variance_share double"
    return create_literal_df(diaries.sparkSession, rows, schema)


def find_most_similar_days(
    diaries: DataFrame,
    k: int = NEIGHBORS,
    approx_factors: Sequence[float] = NEIGHBOR_APPROXIMATION_FACTORS,
) -> DataFrame:
    """Find each respondent's `k` nearest neighbours by day vector. Set `approx_factors` to ones for an exact search."""
    return nearest_neighbors(
        day_vectors(diaries), k, *approx_factors
    ).withColumnRenamed("id", "tucaseid")


def day_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each respondent to one of six day-type clusters."""
    return DayTypes(read_table(spark, data_dir, "diaries")).members()


def day_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and mean hours per category of the six day-type clusters."""
    return DayTypes(read_table(spark, data_dir, "diaries")).profiles()


def time_use_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of daily time use."""
    return principal_components(read_table(spark, data_dir, "diaries"))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each respondent's five approximate nearest neighbours by time use."""
    return find_most_similar_days(read_table(spark, data_dir, "diaries"))
