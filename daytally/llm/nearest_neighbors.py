"""Approximate nearest neighbor search using random-projection forests.

Every vector is indexed. A single tree, fitted on a bounded sample, partitions the space into regions, and large regions
are sharded by a hash of the id. Each shard builds its own forest. Queries are routed to their nearest regions and
processed in blocks. Each shard reranks its leaf candidates by exact distance and returns its top k, which Spark merges.

The number of regions and leaves to search is calibrated against brute force, so the recall target holds for any data.
Clustered vectors need few. Uniform high-dimensional vectors need most, and the cost then grows with both tables.
"""

import math
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from daytally.functions.draws import uniform
from daytally.functions.wide import constant_array
from daytally.llm.columns import positions
from daytally.llm.projection_forest import ProjectionForest, Trees
from daytally.llm.tables import write_staging_table
from daytally.operators.matrices import flatten_lists, to_matrix

_NEIGHBOR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 24
    leaf_size: int = 24
    # Recall targets for the searched regions and leaves, measured using `probes` indexed vectors as queries.
    region_recall: float = 0.99
    leaf_recall: float = 0.98
    probes: int = 64
    # Maximum total number of vector components in the sample used to fit the regions.
    sample_components: int = 4_000_000
    shard_rows: int = 16_384
    query_block_rows: int = 16_384
    seed: int = 0


def nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Find the approximate `k` nearest neighbors of each query, excluding the vector with the query's own id.

    Only the `vec_id` and `embedding` columns of each input are read. Returns `query_id`, a one-based `rank`,
    `vec_id` and `score`, the Euclidean distance in double precision. Ties go to the smaller id, including among any
    number of duplicate vectors. If a query has fewer than `k` candidates, all are returned.

    Rows are ignored if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    Only vectors of equal length are compared. Rows are deduplicated by id, keeping the first valid vector in sort
    order. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    indexed = write_staging_table(
        _select_valid_vectors(vectors, vec_id, embedding), "vectors"
    )
    regions = Regions.fit(indexed, k, settings)
    indexed = indexed.withColumn("region", regions.home())
    routed_queries = write_staging_table(
        _select_valid_vectors(queries, vec_id, embedding).withColumn(
            "region", regions.nearest()
        ),
        "queries",
    )
    routed_queries = routed_queries.withColumn("region", F.explode("region"))
    num_shards = regions.parts(indexed, settings.shard_rows)
    num_blocks = regions.parts(routed_queries, settings.query_block_rows)

    def salt_and_group(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> GroupedData:
        salted = df.withColumn(salt_col, F.pmod(F.hash("id"), num_salts)).withColumn(
            "length", F.size("vector")
        )
        return salted.withColumn(
            replica_col, F.explode(positions(num_replicas))
        ).groupBy("region", "shard", "block", "length")

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, query_block, k, settings)
            if len(shard) and len(query_block)
            else _NEIGHBOR_SCHEMA.empty_table()
        )

    cogrouped = salt_and_group(
        indexed, "shard", num_shards, "block", num_blocks
    ).cogroup(salt_and_group(routed_queries, "block", num_blocks, "shard", num_shards))
    candidates = cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class Regions:
    """A partitioning with one region per leaf of `tree`, plus one for vectors not of the most common `length`."""

    tree: Trees
    length: int
    visits: int

    @classmethod
    def fit(cls, indexed: DataFrame, k: int, settings: ForestSettings) -> "Regions":
        length_counts = indexed.groupBy(F.size("vector").alias("length")).count()
        length, count = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            1,
        )
        max_samples = max(1, settings.sample_components // length)
        sample_key = uniform(settings.seed, "id")
        sample_df = (
            indexed.where(
                (F.size("vector") == length) & (sample_key < max_samples / count)
            )
            .orderBy(sample_key)
            .limit(max_samples)
        )
        sample = (
            flatten_lists(sample_df.toArrow()["vector"])
            .reshape(-1, length)
            .astype(np.float64)
        )
        sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, length))
        leaf_size = max(
            k + 1, math.ceil(len(sample) * settings.shard_rows / (2 * count))
        )
        forest = ProjectionForest(sample, 1, leaf_size, settings.seed + 1)
        return cls(
            forest.trees,
            length,
            forest.leaves_for_recall(settings.region_recall, k, settings.probes),
        )

    def home(self) -> Column:
        # Capture the fields rather than `self`, whose methods depend on modules that executors may not have.
        tree, length = self.tree, self.length

        @F.arrow_udf("int")
        def assign_region(vectors: pa.Array) -> pa.Array:
            length_matches = pc.list_value_length(vectors).to_numpy() == length
            regions = np.full(len(vectors), tree.width, np.int32)
            regions[length_matches] = tree.home_leaves(
                flatten_lists(vectors.filter(length_matches)).reshape(-1, length)
            )
            return pa.array(regions)

        return assign_region("vector")

    def nearest(self) -> Column:
        tree = self.tree
        length = self.length
        max_regions = self.visits

        def route_query(query: list[float]) -> list[int]:
            return (
                list(islice(tree.leaves_by_priority(query), max_regions))
                if len(query) == length
                else [tree.width]
            )

        @F.arrow_udf("array<int>")
        def find_nearest_regions(vectors: pa.Array) -> pa.Array:
            return pa.array(
                [route_query(query.as_py()) for query in vectors], pa.list_(pa.int32())
            )

        return find_nearest_regions("vector")

    def parts(self, df: DataFrame, rows_per_partition: int) -> Column:
        """Return the number of partitions needed to hold the rows of `df` in the current row's region."""
        sizes = dict(df.groupBy("region").count().collect())
        counts = [
            math.ceil(sizes.get(region, 0) / rows_per_partition)
            for region in range(self.tree.width + 1)
        ]
        return constant_array(counts, "int")[F.col("region")]


def _select_valid_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    # Spark orders NaN above infinity, so this comparison also excludes NaN.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector")
    )
    valid_vectors = vectors.where(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Find each query's top `k` in a shard. Duplicate vectors share one forest entry that maps to their smallest ids."""
    ids, vectors = _to_ids_and_matrix(shard)
    _, first_rows, row_to_entry = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    first_rows, row_to_entry = np.unique(
        first_rows[row_to_entry.ravel()], return_inverse=True
    )
    ids_by_entry = np.split(
        ids[np.argsort(row_to_entry, kind="stable")],
        np.cumsum(np.bincount(row_to_entry))[:-1],
    )
    forest = ProjectionForest(
        vectors[first_rows], settings.trees, settings.leaf_size, settings.seed
    )
    num_leaves = forest.leaves_for_recall(settings.leaf_recall, k, settings.probes)

    neighbors = []
    for query_id, query in zip(*_to_ids_and_matrix(query_block)):
        entries, distances = forest.rerank(
            query, forest.candidates(query, num_leaves), k + 1
        )
        candidates = [
            (distance, vec_id)
            for entry, distance in zip(entries, distances)
            for vec_id in ids_by_entry[entry][: k + 1]
        ]
        neighbors += [
            (query_id, vec_id, distance)
            for distance, vec_id in sorted(candidates)
            if vec_id != query_id
        ][:k]
    return (
        pa.table(list(zip(*neighbors)), schema=_NEIGHBOR_SCHEMA)
        if neighbors
        else _NEIGHBOR_SCHEMA.empty_table()
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    return table["id"].to_numpy(), to_matrix(table["vector"]).astype(np.float64)
