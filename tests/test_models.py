"""Validate models against brute-force references and held-out respondents. All verbatim text is synthetic."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from daytally.operators.kmeans import ConvergenceError, fit_kmeans
from daytally.operators.neighbors import nearest_neighbors
from daytally.plans.models.autocoder import (
    activity_autocoder,
    autocoder_accuracy,
    predict_codes,
)
from daytally.plans.models.day_shapes import (
    NEIGHBOR_APPROXIMATION_FACTORS,
    DayTypes,
    find_most_similar_days,
    principal_components,
    time_use_components,
)
from daytally.plans.models.sequences import classify_sequences, day_sequence_typology
from daytally.plans.models.working_status import evaluate_predictions, score_respondents
from daytally.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import make_diary, frame

parametrize_datasets = pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])


def load_day_vectors(data_dir: str) -> pd.DataFrame:
    minutes = (
        run_sql(data_dir, "SELECT DISTINCT * FROM diaries")
        .to_pandas()
        .set_index("tucaseid")
        .filter(regex=r"^t\d")
    )
    return (
        minutes.fillna(0)
        .clip(lower=0)
        .T.groupby(lambda code: code[:3])
        .sum()
        .T.sort_index()
        / 60
    )


def pairwise_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(vectors - other, axis=1) for other in others]
    )


def reference_kmeans_cost(vectors: np.ndarray, seed: int) -> float:
    centers = np.random.default_rng(seed).choice(
        np.unique(vectors, axis=0), 6, replace=False
    )
    for _ in range(100):
        labels = pairwise_distances(vectors, centers).argmin(1)
        centers = np.array(
            [vectors[labels == label].mean(0) for label in np.unique(labels)]
        )
    return np.square(pairwise_distances(vectors, centers).min(1)).sum()


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (
        np.sign(
            scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
        ).mean()
        + 1
    ) / 2


@parametrize_datasets
def test_day_types_cost_is_close_to_best_reference_kmeans_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = load_day_vectors(data_dir)
    day_types = DayTypes(read_table(spark, data_dir, "diaries"))
    members = day_types.members().toPandas().set_index("tucaseid").sort_index()
    centroids = vectors.groupby(members.cluster_no).mean()
    distances = pairwise_distances(vectors.to_numpy(), centroids.to_numpy())

    assert members.index.equals(vectors.index) and list(centroids.index) == list(
        range(6)
    )
    np.testing.assert_allclose(
        members.distance,
        distances[np.arange(len(distances)), members.cluster_no],
        atol=1e-9,
    )
    assert (distances.argmin(1) == members.cluster_no).mean() >= 0.95
    assert np.square(members.distance).sum() <= 1.05 * min(
        reference_kmeans_cost(vectors.to_numpy(), n) for n in range(10)
    )
    profiles = day_types.profiles().toPandas()
    np.testing.assert_allclose(
        profiles.pivot(index="cluster_no", columns="category", values="mean_hours"),
        centroids,
    )
    assert (
        profiles.groupby("cluster_no").respondents.max().to_dict()
        == members.cluster_no.value_counts().to_dict()
    )


@pytest.mark.parametrize("different, expected", [(1, 1), (3, 3), (6, 6)])
def test_rare_days_form_separate_clusters(spark, different, expected):
    diaries = [
        make_diary(case_id, t010101=case_id if case_id < different else 0)
        for case_id in range(6000)
    ]
    members = DayTypes(frame(spark, "diaries", diaries)).members().toPandas()
    assert (members.cluster_no.nunique(), members.distance.max()) == (
        expected,
        pytest.approx(0),
    )


def test_kmeans_isolates_outliers_and_raises_if_not_converged(spark):
    x_expr = "if(id < 3, 1000D * (id + 1), (id % 997) / 997)"
    points = spark.range(60_000).selectExpr(
        "id", f"array({x_expr}, (id % 991) / 991) AS vector"
    )

    assert sorted(fit_kmeans(points, 4, seed=1).sizes) == [1, 1, 1, 59_997]
    with pytest.raises(ConvergenceError):
        fit_kmeans(points, 20, seed=1, max_passes=1)


@parametrize_datasets
def test_principal_components_match_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = load_day_vectors(data_dir)
    _, singular_values, directions = np.linalg.svd(
        vectors - vectors.mean(), full_matrices=False
    )
    variances = singular_values**2 / (len(vectors) - 1)

    components = (
        time_use_components(spark, data_dir)
        .toPandas()
        .sort_values("category")
        .groupby("component_no")
    )

    assert list(components.groups) == [1, 2, 3]
    for (_, actual), direction, variance in zip(components, directions, variances):
        np.testing.assert_allclose(
            actual.loading,
            direction * np.sign(direction[np.abs(direction).argmax()]),
            atol=1e-9,
        )
        np.testing.assert_allclose(actual.component_variance, variance)
        np.testing.assert_allclose(actual.variance_share, variance / variances.sum())


def test_identical_day_vectors_have_no_principal_components(spark):
    assert (
        principal_components(
            frame(
                spark, "diaries", [make_diary(1, t010101=7), make_diary(2, t010201=7)]
            )
        ).count()
        == 0
    )


def assert_neighbors_within(
    actual: pd.DataFrame, vectors: pd.DataFrame, count: int, slack: float
) -> None:
    actual = actual.set_axis(
        ["id", "rank_no", "neighbor_id", "distance"], axis=1
    ).sort_values(["id", "rank_no"])
    kth_distances = np.sort(
        pairwise_distances(vectors.to_numpy(), vectors.to_numpy()), axis=1
    )[:, count]
    ranked_distances = actual.distance.to_numpy().reshape(len(vectors), count)
    expected_distances = np.linalg.norm(
        vectors.loc[actual.id].to_numpy() - vectors.loc[actual.neighbor_id].to_numpy(),
        axis=1,
    )

    assert list(actual.rank_no) == list(range(1, count + 1)) * len(vectors)
    assert (actual.id != actual.neighbor_id).all() and not actual.duplicated(
        ["id", "neighbor_id"]
    ).any()
    np.testing.assert_allclose(actual.distance, expected_distances, atol=1e-9)
    assert (np.diff(ranked_distances) >= 0).all() and (
        ranked_distances[:, -1] <= slack * kth_distances + 1e-9
    ).all()


@parametrize_datasets
def test_similar_days_are_approximate_nearest_neighbors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    neighbors = find_most_similar_days(
        read_table(spark, data_dir, "diaries")
    ).toPandas()
    assert_neighbors_within(neighbors, load_day_vectors(data_dir), count=5, slack=1.2)


@pytest.mark.parametrize("slack", [1.0, 1.2])
def test_nearest_neighbors_handles_many_cells_and_duplicate_points(spark, slack):
    rng = np.random.default_rng(5)
    gaussian = rng.normal(size=(500, 4))
    grid_points = rng.integers(3, size=(300, 4))
    duplicates = np.ones((400, 4))
    vectors = pd.DataFrame(
        np.vstack([gaussian, grid_points, duplicates, [[90, 0, 0, 0]]])
    )
    points = spark.createDataFrame(
        list(enumerate(vectors.to_numpy().tolist())), "id bigint, vector array<double>"
    )

    assert_neighbors_within(
        nearest_neighbors(points, 3, slack, cell_rows=60).toPandas(), vectors, 3, slack
    )


def test_cross_cell_neighbor_search_is_accurate_and_independent_of_partitioning(
    spark, medium_dir
):
    vectors = load_day_vectors(medium_dir)
    points = spark.createDataFrame(
        pa.table({"id": vectors.index, "vector": vectors.to_numpy().tolist()})
    )
    baseline, repartitioned = (
        nearest_neighbors(
            points.repartition(num_partitions),
            5,
            *NEIGHBOR_APPROXIMATION_FACTORS,
            cell_rows=200,
        ).toArrow()
        for num_partitions in (1, 5)
    )
    kth_distances = np.sort(
        pairwise_distances(vectors.to_numpy(), vectors.to_numpy()), axis=1
    )[:, 5]

    assert_same_table(baseline, repartitioned)
    assert_neighbors_within(
        baseline.to_pandas(), vectors, count=5, slack=NEIGHBOR_APPROXIMATION_FACTORS[1]
    )
    assert (
        baseline.to_pandas().groupby("id").distance.max() <= 1.2 * kth_distances + 1e-9
    ).mean() >= 0.97


def test_border_slack_is_reduced_when_miss_rate_exceeds_threshold(spark, monkeypatch):
    vectors = np.random.default_rng(6).uniform(size=(900, 2))
    points = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    )
    kth_distances = np.sort(pairwise_distances(vectors, vectors), axis=1)[:, 3]

    def compute_share_within_tolerance() -> float:
        neighbors = nearest_neighbors(
            points, 3, slack=1.05, border_slack=6, cell_rows=40
        ).toPandas()
        return (
            neighbors.groupby("id").distance.max() <= 1.05 * kth_distances + 1e-9
        ).mean()

    assert compute_share_within_tolerance() >= 0.95
    monkeypatch.setattr("daytally.operators.neighbors.MAX_MISSED_SHARE", 1.0)
    assert compute_share_within_tolerance() < 0.9


def test_multilevel_cell_splitting_uses_a_single_cogroup(spark, monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(700, 3))
    points = spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    )
    original_cogroup, calls = GroupedData.cogroup, []
    monkeypatch.setattr(
        GroupedData,
        "cogroup",
        lambda left, right: calls.append(left) or original_cogroup(left, right),
    )
    monkeypatch.setattr("daytally.operators.neighbors.FANOUT", 3)

    assert_neighbors_within(
        nearest_neighbors(points, 3, cell_rows=40).toPandas(),
        pd.DataFrame(vectors),
        3,
        1.0,
    )
    assert len(calls) == 1


def test_neighbor_count_is_capped_by_number_of_other_respondents(spark):
    neighbors = find_most_similar_days(
        frame(
            spark, "diaries", [make_diary(1), make_diary(1), make_diary(2, t010101=60)]
        )
    )
    assert collect_sorted_rows(neighbors) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]


def test_employment_model_outperforms_work_minutes_baseline(spark, medium_dir):
    scored = score_respondents(read_table(spark, medium_dir, "diaries"))
    respondents = (
        scored.toPandas()
        .set_index("tucaseid")
        .join(load_day_vectors(medium_dir), how="outer")
    )
    test = respondents[respondents.split == "test"]
    train_base_rate = respondents.label[respondents.split == "train"].mean()

    metrics = evaluate_predictions(scored)

    assert respondents.probability.between(0, 1).all() and (test.index % 5 == 0).all()
    assert metrics.test_respondents == len(test)
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(test.probability, test.label == 1)
    )
    assert metrics.mean_squared_error == pytest.approx(
        np.square(test.probability - test.label).mean()
    )
    assert metrics.baseline_error == pytest.approx(
        np.square(train_base_rate - test.label).mean()
    )
    assert metrics.area_under_roc > area_under_roc(test.t05, test.label == 1)
    assert metrics.mean_squared_error < metrics.baseline_error


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir):
    diaries = read_table(spark, odd_dir, "diaries")
    flipped = diaries.withColumn(
        "telfs", F.expr("if(tucaseid % 5 = 0 AND telfs IN (1, 3), 4 - telfs, telfs)")
    )
    assert_same_table(
        *[score_respondents(df).drop("label").toArrow() for df in (diaries, flipped)]
    )


def test_single_class_training_set_still_yields_probabilities(spark):
    scored = score_respondents(
        frame(
            spark,
            "diaries",
            [make_diary(1), make_diary(2), make_diary(3, telfs=None, t050101=None)],
        )
    )
    assert collect_sorted_rows(scored, "split", "probability") == [
        ("train", 0.75),
        ("train", 0.75),
        ("unlabelled", 0.75),
    ]


def test_autocoder_outperforms_exact_match_baseline(spark, medium_dir):
    query = "SELECT DISTINCT *, lower(trim(verbatim, ' ')) AS text FROM episodes WHERE text <> ''"
    episodes = run_sql(medium_dir, query).to_pandas().set_index("episode_id")
    labeled = episodes[episodes.activity_code.fillna("").str.fullmatch("t[0-9]{6}")]
    train = labeled[labeled.tucaseid % 5 != 0]
    test = labeled[labeled.tucaseid % 5 == 0]
    counts = train.groupby(["text", "activity_code"], as_index=False).size()
    code_by_text = (
        counts.loc[counts.groupby("text")["size"].idxmax()]
        .set_index("text")
        .activity_code
    )
    baseline_predictions = test.text.map(code_by_text).fillna(
        train.activity_code.mode()[0]
    )

    predictions = (
        activity_autocoder(spark, medium_dir)
        .toPandas()
        .set_index("episode_id")
        .predicted_code
    )
    accuracy = (predictions[test.index] == test.activity_code).mean()

    assert sorted(predictions.index) == sorted(episodes.index.difference(train.index))
    assert predictions.isin(train.activity_code).all()
    assert accuracy > (baseline_predictions == test.activity_code).mean()
    assert tuple(autocoder_accuracy(spark, medium_dir).first()) == (
        len(test),
        pytest.approx(accuracy),
    )


def test_autocoder_uses_full_text_and_ignores_held_out_labels(spark, tight_limits):
    train_rows = [(1, "t010101", "slept")] * 3 + [(2, "t110101", "Frühstück")] * 2
    inference_rows = [
        (3, None, " SLEPT "),
        (3, "T1", "hm " * 3000 + "frühstück"),
        (3, "", "???"),
        *[(5, "t130124", "ran")] * 9,
    ]
    rows = [
        {
            "episode_id": episode_id,
            "tucaseid": case_id,
            "activity_code": code,
            "verbatim": text,
        }
        for episode_id, (case_id, code, text) in enumerate(inference_rows + train_rows)
    ]
    predictions = dict(
        collect_sorted_rows(
            predict_codes(frame(spark, "episodes", rows)),
            "episode_id",
            "predicted_code",
        )
    )
    assert predictions == {
        **dict.fromkeys(range(len(inference_rows)), "t010101"),
        1: "t110101",
    }


def test_days_with_equal_totals_are_classified_by_timing(spark):
    shifts = {
        "early work": range(5, 13),
        "late work": range(14, 22),
        "night work": range(20, 28),
        "split work": [*range(8, 12), *range(17, 21)],
        "short work": range(8, 12),
        "daytime work": range(9, 17),
        "long work": range(8, 20),
        "free day": [],
    }
    shift_by_id = dict(enumerate(list(shifts) * 4))
    rows = [
        {
            "episode_id": 100 * case_id + hour,
            "tucaseid": case_id,
            "activity_code": "t050101" if hour in shifts[shift] else "t010101",
            "started_at": datetime(2021, 3, 1) + timedelta(days=case_id, hours=hour),
            "duration_min": 60 - case_id % 3,
        }
        for case_id, shift in shift_by_id.items()
        for hour in range(4, 28)
    ]

    types = (
        classify_sequences(frame(spark, "episodes", rows), type_count=len(shifts))
        .orderBy("tucaseid")
        .collect()
    )

    assert (
        [row.type_name for row in types]
        == [shift_by_id[row.typical_tucaseid] for row in types]
        == list(shift_by_id.values())
    )
    assert types[0].typical_day == "04:00 sleep, 05:00 work, 13:00 sleep"


def test_every_respondent_with_a_timed_episode_is_classified(
    spark, odd_dir, tight_limits
):
    timed_episodes = run_sql(
        odd_dir,
        "FROM episodes WHERE started_at IS NOT NULL AND duration_min BETWEEN 1 AND 1440",
    )
    types = day_sequence_typology(spark, odd_dir).toPandas()

    assert sorted(types.tucaseid) == sorted(
        timed_episodes["tucaseid"].unique().to_pylist()
    )
    assert (
        types.groupby("type_no").tucaseid.transform("size") == types.type_size
    ).all()


def test_large_dataset_yields_a_split_work_type_and_unique_type_names(spark, large_dir):
    types = (
        day_sequence_typology(spark, large_dir)
        .select("type_no", "type_name")
        .distinct()
    )
    names = [name for _, name in collect_sorted_rows(types)]

    assert len(set(names)) == len(names) == 10
    assert any(name.startswith("split work") for name in names)
