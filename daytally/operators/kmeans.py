"""Full-batch k-means clustering.

Candidate centers are sampled with k-means|| (Bahmani et al., 2012) and weighted by the number of points nearest to
them. Several runs are initialized from the candidates, and each pass over the points advances all of them. The run with
the lowest within-cluster sum of squares is selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.draws import uniform
from daytally.operators.matrices import to_matrix

INIT_PASSES = 3
CANDIDATES_PER_PASS = 150
NUM_RUNS = 10
MAX_PASSES = 100
# Stop once at most this fraction of the points is nearer to another cluster's mean than to its own.
CONVERGENCE_TOLERANCE = 0.01


class ConvergenceError(RuntimeError):
    """K-means did not converge within the maximum number of passes."""


@dataclass(frozen=True)
class Clusters:
    """A clustering that assigns each point to the nearest of `centers`, with the resulting `sizes` and `means`."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Return `id`, `cluster_no` and the `distance` to that cluster's mean, for points with `id` and `vector`."""
        label_points = partial(_label_points, centers=self.centers, means=self.means)
        return points_df.select("id", "vector").mapInArrow(
            label_points, "id bigint, cluster_no int, distance double"
        )

    def explained(self) -> float:
        """Return the points' uncentered sum of squares minus the within-cluster sum of squares."""
        return float(self.sizes @ np.square(self.means).sum(1))


def fit_kmeans(
    points_df: DataFrame, cluster_count: int, seed: int, max_passes: int = MAX_PASSES
) -> Clusters:
    """Cluster materialized points with a unique `id` and a `vector`.

    No cluster is empty, and there are fewer than `cluster_count` only if there are fewer distinct vectors. Raises
    `ConvergenceError` if any run fails to converge within `max_passes`.
    """
    sampled_vectors = _sample_candidates(points_df, cluster_count, seed)
    if not len(sampled_vectors):
        return Clusters(sampled_vectors, np.zeros(0, np.int64), sampled_vectors)
    ((candidates, _),) = _run_lloyd_pass(points_df, [(sampled_vectors, None)])
    initial_centers = [
        _init_centers(candidates, cluster_count, np.random.default_rng([seed, run_no]))
        for run_no in range(NUM_RUNS)
    ]

    active_runs, converged_runs = [
        clusters
        for clusters, _ in _run_lloyd_pass(
            points_df, [(centers, None) for centers in initial_centers]
        )
    ], []
    for _ in range(max_passes):
        active_runs = [
            _fill_missing_clusters(
                points_df, clusters, min(cluster_count, len(sampled_vectors))
            )
            for clusters in active_runs
        ]
        updates = zip(
            active_runs,
            _run_lloyd_pass(
                points_df,
                [(clusters.means, clusters.centers) for clusters in active_runs],
            ),
        )
        active_runs = []
        for clusters, (next_clusters, reassigned_count) in updates:
            if reassigned_count <= CONVERGENCE_TOLERANCE * clusters.sizes.sum():
                converged_runs.append(clusters)
            else:
                active_runs.append(next_clusters)
        if not active_runs:
            return max(converged_runs, key=Clusters.explained)
    raise ConvergenceError(
        f"{len(active_runs)} of {NUM_RUNS} tries of k-means had not settled after {max_passes} passes"
    )


def _sample_candidates(
    points_df: DataFrame, min_candidates: int, seed: int
) -> np.ndarray:
    """Sample distinct vectors, weighting points in each pass by squared distance to the nearest existing candidate."""
    candidates = np.zeros((0, 0))
    for pass_no in count(1):
        keyed_df = points_df.select(
            "id", "vector", (-F.log(uniform(seed, "id", F.lit(pass_no)))).alias("lot")
        )
        if len(candidates):
            keyed_df = keyed_df.mapInArrow(
                partial(_sample_weighted_points, drawn=candidates),
                "id bigint, vector array<double>, lot double",
            )
        # Unlike `take`, this merges each task's top rows on the executors, so more tasks send no more data to the driver.
        new_candidates = (
            keyed_df.orderBy("lot", "id")
            .limit(CANDIDATES_PER_PASS)
            .toArrow()["vector"]
            .to_pylist()
        )
        if not new_candidates:
            return candidates
        candidates = np.unique([*candidates, *new_candidates], axis=0)
        if pass_no >= INIT_PASSES and len(candidates) >= min_candidates:
            return candidates


def _init_centers(
    candidates: Clusters, cluster_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute initial centers by running weighted k-means over the candidates, with k-means++ initialization."""
    vectors = candidates.means
    weights = candidates.sizes
    initial_centers, sampling_weights = [], weights
    min_sq_distances = np.full(len(vectors), np.inf)
    while len(initial_centers) < cluster_count and sampling_weights.any():
        initial_centers.append(
            vectors[
                rng.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_distances(vectors, initial_centers[-1])
        )
        sampling_weights = weights * min_sq_distances

    centers, labels = np.array(initial_centers), None
    for _ in range(MAX_PASSES):
        previous_labels = labels
        labels = _nearest_center(vectors, centers)
        if np.array_equal(previous_labels, labels):
            break
        member_weights = weights * (labels == np.unique(labels)[:, None])
        centers = np.einsum("ij,jk->ik", member_weights, vectors) / member_weights.sum(
            1, keepdims=True
        )
    return centers


def _run_lloyd_pass(
    points_df: DataFrame, tries: Sequence[tuple[np.ndarray, np.ndarray | None]]
) -> list[tuple[Clusters, int]]:
    """Return each run's non-empty clusters and the number of points reassigned since its previous centers, if any."""
    partial_sums_df = points_df.select("vector").mapInArrow(
        partial(_sum_clusters, tries=tries), "sums array<double>"
    )
    totals_df = (
        partial_sums_df.select(F.posexplode("sums").alias("place", "term"))
        .groupBy("place")
        .sum("term")
    )
    totals = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        -1, tries[0][0].shape[1] + 2
    )
    results = []
    for centers, _ in tries:
        run_totals = totals[: len(centers)]
        totals = totals[len(centers) :]
        non_empty = run_totals[:, 0] > 0
        sizes = run_totals[non_empty, 0]
        reassigned_counts = run_totals[:, 1]
        sums = run_totals[non_empty, 2:]
        results.append(
            (
                Clusters(
                    centers[non_empty], sizes.astype(np.int64), sums / sizes[:, None]
                ),
                int(reassigned_counts.sum()),
            )
        )
    return results


def _fill_missing_clusters(
    points_df: DataFrame, clusters: Clusters, cluster_count: int
) -> Clusters:
    """For each missing cluster, add the point farthest from its nearest center as a new center."""
    for _ in range(cluster_count - len(clusters.centers)):
        distances_df = Clusters(
            clusters.centers, clusters.sizes, clusters.centers
        ).assign(points_df)
        farthest = distances_df.orderBy(F.desc("distance"), "id").first()
        centers = np.vstack(
            [
                clusters.centers,
                points_df.where(F.col("id") == farthest.id).first().vector,
            ]
        )
        ((clusters, _),) = _run_lloyd_pass(points_df, [(centers, None)])
    return clusters


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.square(vectors - others).sum(1)


def _nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, `einsum` sums every row in the same order, so identical vectors get the same label.
    return (
        np.square(centers).sum(1) - 2 * np.einsum("ij,kj->ik", vectors, centers)
    ).argmin(1)


def _sample_weighted_points(
    batches: Iterator[pa.RecordBatch], drawn: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the points in each batch with the smallest exponential sampling keys after dividing by their weights."""
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        sq_distances = _squared_distances(
            vectors, drawn[_nearest_center(vectors, drawn)]
        )
        sampling_keys = pa.array(
            batch["lot"].to_numpy()[sq_distances > 0] / sq_distances[sq_distances > 0]
        )
        yield batch.filter(sq_distances > 0).set_column(
            2, "lot", sampling_keys
        ).sort_by("lot")[:CANDIDATES_PER_PASS]


def _sum_clusters(
    batches: Iterator[pa.RecordBatch],
    tries: Sequence[tuple[np.ndarray, np.ndarray | None]],
) -> Iterator[pa.RecordBatch]:
    """Accumulate the point count, newly assigned point count and vector sum for each run and cluster."""
    sums = [np.zeros((len(centers), centers.shape[1] + 2)) for centers, _ in tries]
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        for run_sums, (centers, previous_centers) in zip(sums, tries):
            labels = _nearest_center(vectors, centers)
            reassigned = labels != (
                labels
                if previous_centers is None
                else _nearest_center(vectors, previous_centers)
            )
            for label in np.unique(labels):
                in_cluster = labels == label
                run_sums[label] += np.append(
                    [in_cluster.sum(), reassigned[in_cluster].sum()],
                    vectors[in_cluster].sum(0),
                )
    yield pa.record_batch({"sums": [np.vstack(sums).ravel()]})


def _label_points(
    batches: Iterator[pa.RecordBatch], centers: np.ndarray, means: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        labels = _nearest_center(vectors, centers)
        distances = np.sqrt(_squared_distances(vectors, means[labels]))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "cluster_no": labels.astype(np.int32),
                "distance": distances,
            }
        )
