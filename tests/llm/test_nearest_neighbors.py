import math

import numpy as np
import pytest

from daytally.llm.nearest_neighbors import ForestSettings, Regions, nearest_neighbors
from daytally.llm.projection_forest import ProjectionForest
from daytally.llm.queries import embedding_neighbors
from daytally.llm.tables import read_corpus_table
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        neighbors = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbors] == list(range(1, 11))
        assert [row.score for row in neighbors] == pytest.approx(
            sorted(distances[[row.vec_id for row in neighbors]]), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbors} & set(np.argsort(distances)[1:11])
        )
    return hits / (10 * len(query_ids))


def test_recall_across_multiple_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 48)).round(3)
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = ForestSettings(shard_rows=2500, query_block_rows=70)
    results = nearest_neighbors(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), settings=settings
    ).collect()

    assert compute_recall(results, vectors, range(0, 6000, 50)) >= 0.93


def test_embedding_neighbors_schema_and_recall(spark, small_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                read_corpus_table(spark, small_dir, "embeddings").collect()
            )
        ]
    )
    neighbors_df = embedding_neighbors(spark, small_dir)

    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(neighbors_df.collect(), vectors, range(0, len(vectors), 100))
        >= 0.9
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (8000, 32)
    )
    forest = ProjectionForest(vectors, trees=12, leaf_size=24, seed=0)
    num_leaves = forest.leaves_for_recall(0.97, k=10, probes=32)

    assert len(forest.candidates(vectors[77], num_leaves)) < 0.05 * len(vectors)
    assert set(forest.leaves[: forest.trees.width].ravel()) == set(range(len(vectors)))


def test_queries_on_clustered_vectors_visit_few_regions(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(200, 16)).repeat(40, axis=0) + rng.normal(0, 0.02, (8000, 16))
    ).round(5)
    embeddings_df = create_literal_df(spark, enumerate(vectors.tolist()), SCHEMA)
    settings = ForestSettings(trees=4, shard_rows=250)
    regions = Regions.fit(embeddings_df.toDF("id", "vector"), 10, settings)
    results = nearest_neighbors(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0"), settings=settings
    ).collect()

    assert regions.tree.width == 64 and regions.visits <= 4
    assert compute_recall(results, vectors, range(0, 8000, 50)) >= 0.93


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 1.0]),
        (11, [1.0, -1.0]),
    ]
    rows += [
        (11, [1.0, -1.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [1.0, 3.0, 4.0]),
        (30, [5.0]),
    ]
    rows += [(vec_id, [9.0, 0.0]) for vec_id in range(100, 2000)]
    embeddings_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    queries_df = embeddings_df.where(
        "vec_id IS NULL OR vec_id <= 10 OR vec_id IN (20, 30, 101)"
    )

    assert sorted(
        nearest_neighbors(
            embeddings_df, queries_df, 3, ForestSettings(shard_rows=700)
        ).collect()
    ) == [
        *((10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 100, 8.0)),
        (20, 1, 21, 5.0),
        *((101, 1, 100, 0.0), (101, 2, 102, 0.0), (101, 3, 103, 0.0)),
    ]
    assert nearest_neighbors(embeddings_df.limit(0), queries_df).collect() == []
    assert nearest_neighbors(embeddings_df, queries_df.limit(0)).collect() == []
