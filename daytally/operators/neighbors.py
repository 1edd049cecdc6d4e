"""Approximate k-nearest-neighbour search for every point, with a guaranteed error bound.

Spark partitions the space along its principal axes into cells of bounded size, splitting oversized cells until none
remain. Each point searches its home cell first, then every other cell whose bounding box could contain a significantly
closer neighbour. The number of cells searched is not capped, so the bound holds for every point. The result depends
only on the points, not on the cluster or the input partitioning.

The k-d tree splits and bounding boxes take only a few numbers per cell, so every task receives all of them and assigns
points to cells without a shuffle. Regardless of tree depth, points are shuffled only for the local (home cell) search
and the cross-cell search.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.draws import uniform
from daytally.operators.matrices import to_matrix
from daytally.operators.moments import compute_moments
from daytally.operators.skew import Lookup, lookup_join
from daytally.operators.space_cuts import (
    build_kd_tree,
    home_leaves,
    find_leaves_within_radius,
    squared_distances_to_box,
)
from daytally.sources.scratch import materialize

CELL_ROWS = 20_000
# The approximate maximum number of child cells per split, and the number of points sampled per child cell.
FANOUT, SAMPLE_ROWS_PER_CELL = 256, 128
# The number of points a query is compared with at a time within a cell.
BLOCK_ROWS = 256
# The number of random points validated with an exact search, and the maximum fraction that may exceed the slack.
PROBES, MAX_MISSED_SHARE = 1000, 0.05

# Holds the k-d tree of each split cell, or the bounding box of each cell. Child cells are named `<cell>/<leaf>`.
_ArraysByCell = dict[str, np.ndarray]
_ROOT_CELL = ""

_QUERY_SCHEMA = "id bigint, vector array<double>, radius double, cell string"
_NEIGHBOR_SCHEMA = "id bigint, neighbor_ids array<bigint>, distances array<double>"
_LOCAL_NEIGHBOR_SCHEMA = f"{_NEIGHBOR_SCHEMA}, vector array<double>, home string"


def nearest_neighbors(
    points: DataFrame,
    k: int,
    slack: float = 1.0,
    border_slack: float | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return `id`, `rank_no`, `neighbor_id` and Euclidean `distance` for the `k` neighbours of each `id` and `vector`.

    The k-th distance is at most `slack` times the true one, so a slack of 1 gives exact results. A larger
    `border_slack` replaces it for neighbours in other cells. In high dimensions a neighbour is close along any single
    axis, so this prunes most cross-cell searches with very few misses. The miss rate is validated: `border_slack` is
    halved until `slack` holds for 95% of `PROBES` random points.
    """
    points = materialize(points.select("id", "vector"))
    # A search also returns the query point. Duplicate vectors beyond the first k + 1 add nothing to any result.
    wanted = k + 1
    hashed = points.withColumn("digest", F.xxhash64("vector"))
    frequent_hashes = Lookup.of(
        hashed.groupBy("digest").count().where(F.col("count") > wanted)
    )
    infrequent, duplicates = (
        frequent_hashes.join(hashed, ["digest"], how).drop("digest")
        for how in ("left_anti", "left_semi")
    )
    numbered = duplicates.withColumn(
        "twin_no", F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    retained_duplicates = materialize(numbered.where(F.col("twin_no") <= wanted))
    search_points = _rotate_to_principal_axes(
        infrequent.union(retained_duplicates.drop("twin_no"))
    )

    neighbors = _search_all(
        search_points, wanted, slack, border_slack or slack, cell_rows
    )
    # Shuffle before exploding: there are far fewer neighbour lists than pairs.
    neighbors = neighbors.union(
        _duplicate_point_neighbors(duplicates, retained_duplicates, wanted)
    ).repartition("id")
    pairs = neighbors.select(
        "id",
        F.inline(F.arrays_zip("neighbor_ids", "distances")).alias(
            "neighbor_id", "distance"
        ),
    )
    rank_no = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy("distance", "neighbor_id"))
        .alias("rank_no")
    )
    non_self_pairs = pairs.where(F.col("id") != F.col("neighbor_id"))
    return non_self_pairs.select("id", rank_no, "neighbor_id", "distance").where(
        F.col("rank_no") <= k
    )


def _rotate_to_principal_axes(points: DataFrame) -> DataFrame:
    """Rotate the points onto their principal axes so that splits follow the variance. Distances are preserved."""
    if (first_row := points.first()) is None:
        return points
    coordinates = points.selectExpr(
        [f"vector[{axis}] AS x{axis}" for axis in range(len(first_row.vector))]
    )
    # Round to single precision so that the order in which partial sums were merged does not affect the result.
    scatter = compute_moments(coordinates, coordinates.columns).scatter.astype(
        np.float32
    )
    axes = np.linalg.eigh(scatter.astype(float)).eigenvectors

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = np.einsum("ij,jk->ik", to_matrix(batch["vector"]), axes)
            yield pa.record_batch({"id": batch["id"], "vector": list(rotated)})

    return materialize(
        points.mapInArrow(rotate_batches, "id bigint, vector array<double>")
    )


def _duplicate_point_neighbors(
    points: DataFrame, retained_duplicates: DataFrame, wanted: int
) -> DataFrame:
    """Return the neighbours of the points excluded from the search: their retained duplicates, at distance 0."""
    capped_vectors = retained_duplicates.where(F.col("twin_no") == wanted).select(
        "vector"
    )
    capped_points = retained_duplicates.join(
        capped_vectors.hint("merge"), "vector", "left_semi"
    )
    ids_by_vector = capped_points.groupBy("vector").agg(
        F.collect_list("id").alias("neighbor_ids")
    )
    excluded = lookup_join(points, ids_by_vector, ["vector"]).where(
        ~F.array_contains("neighbor_ids", F.col("id"))
    )
    return excluded.select(
        "id", "neighbor_ids", F.array_repeat(F.lit(0.0), wanted).alias("distances")
    )


def _search_all(
    points: DataFrame, wanted: int, slack: float, border_slack: float, cell_rows: int
) -> DataFrame:
    cuts = _partition_into_cells(points, max(cell_rows, 4 * wanted))

    def search_home_cell(cell: pa.Table) -> pa.Table:
        neighbors = _search_cell(
            cell.append_column("radius", [np.full(len(cell), np.inf)]),
            cell,
            wanted,
            slack,
        )
        return neighbors.append_column("vector", cell["vector"]).append_column(
            "home", cell["cell"]
        )

    local_results = materialize(
        _with_cell(points, cuts)
        .groupBy("cell")
        .applyInArrow(search_home_cell, _LOCAL_NEIGHBOR_SCHEMA)
    )
    local_neighbors = local_results.drop("vector", "home")
    if not cuts:
        return local_neighbors

    cell_points = local_results.select("id", "vector", F.col("home").alias("cell"))
    boxes = _compute_cell_bounding_boxes(cell_points)
    radius = F.when(F.size("distances") == wanted, F.array_max("distances")).otherwise(
        float("inf")
    )
    queries = local_results.select("id", "vector", radius.alias("radius"), "home")
    while True:
        replicate_queries = partial(
            _replicate_to_nearby_cells, cuts=cuts, boxes=boxes, slack=border_slack
        )
        remote_queries = materialize(
            queries.mapInArrow(replicate_queries, _QUERY_SCHEMA)
        )
        remote_neighbors = _apply_per_cell(
            remote_queries,
            cell_points,
            partial(_search_cell, wanted=wanted, slack=slack),
            _NEIGHBOR_SCHEMA,
            cell_rows,
        )
        all_neighbors = local_neighbors.union(
            materialize(remote_neighbors.where(F.size("distances") > 0))
        )
        if (
            border_slack <= slack
            or _estimate_miss_rate(points, all_neighbors, wanted, slack)
            <= MAX_MISSED_SHARE
        ):
            return all_neighbors
        border_slack = max(slack, border_slack / 2)


def _estimate_miss_rate(
    points: DataFrame, neighbors: DataFrame, wanted: int, slack: float
) -> float:
    """Return the fraction of probes whose neighbour at rank `wanted` is over `slack` times as far as the true one."""
    probes = materialize(points.orderBy(uniform("probes", "id"), "id").limit(PROBES))
    distances = neighbors.join(F.broadcast(probes), "id").select(
        "id", "vector", F.explode("distances").alias("distance")
    )
    rank_no = F.row_number().over(Window.partitionBy("id").orderBy("distance"))
    kth_distances = (
        distances.withColumn("rank_no", rank_no)
        .where((F.col("rank_no") == wanted) & (F.col("distance") > 0))
        .toArrow()
    )
    if not len(kth_distances):
        return 0.0
    count_closer = partial(
        _count_within_radius,
        origins=to_matrix(kth_distances["vector"]),
        radii=kth_distances["distance"].to_numpy() / slack,
    )
    closer_counts = points.select("vector").mapInArrow(
        count_closer, "probe bigint, count bigint"
    )
    missed = (
        closer_counts.groupBy("probe")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= wanted)
    )
    return missed.count() / probes.count()


def _count_within_radius(
    batches: Iterator[pa.RecordBatch], origins: np.ndarray, radii: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the points in a partition that lie within each origin's radius."""
    center = np.median(origins, axis=0)
    centered_origins = origins - center
    counts = np.zeros(len(origins), np.int64)
    factors = -2 * centered_origins.T
    thresholds = np.square(radii) - np.square(centered_origins).sum(1)
    for batch in batches:
        vectors = to_matrix(batch["vector"]) - center
        for block in np.split(vectors, range(BLOCK_ROWS, len(vectors), BLOCK_ROWS)):
            partial_sq_distances = block @ factors
            partial_sq_distances += np.square(block).sum(1, keepdims=True)
            counts += (partial_sq_distances < thresholds).sum(0)
    yield pa.record_batch({"probe": np.arange(len(origins)), "count": counts})


def _partition_into_cells(points: DataFrame, cell_rows: int) -> _ArraysByCell:
    """Split cells until none has more than `cell_rows` points, fitting each cell's splits on a bounded sample."""
    cuts = {}
    for seed in itertools.count():
        oversized_cells = Lookup.of(
            _with_cell(points, cuts)
            .groupBy("cell")
            .count()
            .where(F.col("count") > cell_rows)
        )
        if not oversized_cells:
            return cuts
        random_value = uniform(seed, "id")
        num_children = F.least(2 * F.col("count") / cell_rows, F.lit(FANOUT))
        # Prefilter by the highest possible sampling rate to avoid assigning cells to points that cannot be sampled.
        candidates = _with_cell(
            points.where(random_value * cell_rows <= 2 * SAMPLE_ROWS_PER_CELL), cuts
        )
        is_sampled = random_value * F.col("count") < num_children * SAMPLE_ROWS_PER_CELL
        sample = (
            oversized_cells.join(candidates, ["cell"])
            .withColumn("parts", num_children)
            .where(is_sampled)
        )
        fitted = sample.groupBy("cell").applyInArrow(
            _fit_cell_splits, "cell string, cuts array<array<double>>"
        )
        cuts = cuts | {row.cell: np.array(row.cuts) for row in fitted.collect()}


def _with_cell(points: DataFrame, cuts: _ArraysByCell) -> DataFrame:
    """Add a `cell` column with the leaf cell that contains each point."""

    def find_leaf_cells(cell: str, vectors: np.ndarray) -> np.ndarray:
        cells = np.empty(len(vectors), object)
        for leaf, indices in home_leaves(cuts[cell], vectors):
            child = f"{cell}/{leaf}"
            cells[indices] = (
                find_leaf_cells(child, vectors[indices])
                if len(indices) and child in cuts
                else child
            )
        return cells

    @F.arrow_udf("string")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(find_leaf_cells(_ROOT_CELL, to_matrix(vectors)), pa.string())

    return points.withColumn(
        "cell", assign_cell("vector") if cuts else F.lit(_ROOT_CELL)
    )


def _compute_cell_bounding_boxes(points: DataFrame) -> _ArraysByCell:
    """Return the minimum bounding box of every leaf cell and its ancestors."""
    axes = range(len(points.first().vector))
    bound_exprs = [
        F.expr(f"array({', '.join(f'{agg}(vector[{axis}])' for axis in axes)})")
        for agg in ("min", "max")
    ]
    boxes = {}
    for cell, low, high in points.groupBy("cell").agg(*bound_exprs).collect():
        for enclosing_cell in itertools.accumulate(cell.split("/"), "{}/{}".format):
            current_low, current_high = boxes.get(enclosing_cell, (low, high))
            boxes[enclosing_cell] = np.array(
                [np.minimum(current_low, low), np.maximum(current_high, high)]
            )
    return boxes


def _apply_per_cell(
    df: DataFrame,
    cell_data: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_task: int,
) -> DataFrame:
    """Cogroup `df` and `cell_data` by cell and apply `func`. Cells with many rows are sharded across tasks."""
    shard_counts = Lookup.of(
        df.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias("shards"))
    )
    df = shard_counts.join(df, ["cell"]).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.col("shards"))
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    cell_data = shard_counts.join(cell_data, ["cell"]).withColumn("shard", shard_ids)
    cogrouped = df.groupBy("cell", "shard").cogroup(
        cell_data.toDF(*cell_data.columns).groupBy("cell", "shard")
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(left.drop_columns(["shards", "shard"]), right), schema
    )


def _fit_cell_splits(sample: pa.Table) -> pa.Table:
    cuts = build_kd_tree(
        to_matrix(sample.sort_by("id")["vector"]),
        int(len(sample) / sample["parts"][0].as_py()),
    )
    return pa.table({"cell": sample["cell"][:1], "cuts": [cuts.tolist()]})


def _replicate_to_nearby_cells(
    batches: Iterator[pa.RecordBatch],
    cuts: _ArraysByCell,
    boxes: _ArraysByCell,
    slack: float,
) -> Iterator[pa.RecordBatch]:
    """Emit each point once per leaf cell whose bounding box is within `radius / slack`, excluding its `home` cell."""
    for batch in batches:
        vectors = to_matrix(batch["vector"])
        sq_radii = np.square(batch["radius"].to_numpy() / slack)
        home_cells = batch["home"].to_numpy(zero_copy_only=False)
        queries = batch.drop_columns("home")
        stack = [(_ROOT_CELL, np.arange(len(batch)))]
        while stack:
            cell, indices = stack.pop()
            indices = indices[
                (home_cells[indices] != cell)
                & (
                    squared_distances_to_box(vectors[indices], *boxes[cell])
                    < sq_radii[indices]
                )
            ]
            if len(indices) and cell in cuts:
                nearby_leaves = find_leaves_within_radius(
                    cuts[cell], boxes[cell], vectors[indices], sq_radii[indices]
                )
                stack += [
                    (f"{cell}/{leaf}", indices[matches])
                    for leaf, matches in nearby_leaves
                ]
            elif len(indices):
                yield queries.take(indices).append_column(
                    "cell", pa.repeat(cell, len(indices))
                )


def _search_cell(
    queries: pa.Table, points: pa.Table, wanted: int, slack: float
) -> pa.Table:
    """Return up to `wanted` neighbours from the cell within each query's `radius`, preserving query order."""
    offsets, ids, distances = [0], np.zeros(0, np.int64), np.zeros(0)
    if len(queries):
        points = points.sort_by("id")
        origins = to_matrix(queries["vector"])
        vectors = to_matrix(points["vector"])
        nearest = _find_nearest_indices(
            origins, queries["radius"].to_numpy(), vectors, wanted, slack
        )
        query_indices = np.nonzero(nearest >= 0)[0]
        point_indices = nearest[nearest >= 0]
        offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))
        ids, distances = points["id"].to_numpy()[point_indices], np.linalg.norm(
            origins[query_indices] - vectors[point_indices], axis=1
        )
    list_arrays = [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        for values in (ids, distances)
    ]
    return pa.table([queries["id"], *list_arrays], ["id", "neighbor_ids", "distances"])


def _find_nearest_indices(
    origins: np.ndarray,
    radii: np.ndarray,
    vectors: np.ndarray,
    wanted: int,
    slack: float,
) -> np.ndarray:
    """Return the indices of each origin's `wanted` neighbours, with -1 where too few lie within its radius."""
    cuts = build_kd_tree(vectors, BLOCK_ROWS)
    blocks = dict(home_leaves(cuts, vectors))
    best_indices = np.full((len(origins), wanted), -1)
    best_sq_distances = np.repeat(np.square(radii)[:, None], wanted, axis=1)
    sq_radii = np.square(radii / slack)

    def search_block(query_indices: np.ndarray, block: np.ndarray) -> None:
        low = vectors[block].min(0)
        high = vectors[block].max(0)
        query_indices = query_indices[
            squared_distances_to_box(origins[query_indices], low, high)
            < sq_radii[query_indices]
        ]
        query_vectors = origins[query_indices] - low
        block_vectors = vectors[block] - low
        sq_distances = query_vectors @ (-2 * block_vectors.T)
        sq_distances += np.square(block_vectors).sum(1)
        query_sq_norms = np.einsum("ij,ij->i", query_vectors, query_vectors)
        has_closer = (
            sq_distances.min(1) + query_sq_norms < best_sq_distances[query_indices, -1]
        )
        query_indices = query_indices[has_closer]
        sq_distances = sq_distances[has_closer] + query_sq_norms[has_closer, None]
        sq_distances = np.hstack([best_sq_distances[query_indices], sq_distances])
        top_k = sq_distances.argpartition(wanted - 1, axis=1)[:, :wanted]
        previous_indices = np.take_along_axis(
            best_indices[query_indices], top_k.clip(max=wanted - 1), 1
        )
        best_indices[query_indices] = np.where(
            top_k < wanted, previous_indices, block[(top_k - wanted).clip(min=0)]
        )
        best_sq_distances[query_indices] = np.take_along_axis(sq_distances, top_k, 1)
        sq_radii[query_indices] = best_sq_distances[query_indices, -1] / slack**2

    home_blocks = np.zeros(len(origins), int)
    for leaf, query_indices in home_leaves(cuts, origins):
        home_blocks[query_indices] = leaf
        search_block(query_indices, blocks[leaf])
    for leaf, query_indices in find_leaves_within_radius(
        cuts, (vectors.min(0), vectors.max(0)), origins, sq_radii
    ):
        search_block(query_indices[home_blocks[query_indices] != leaf], blocks[leaf])
    return best_indices
