"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import rebatch_by_key
from daytally.llm.tables import write_staging_table
from daytally.operators.skew import HotKeys

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`. These root nodes get no row.

    `edges` point from a `node` to a smaller `parent`. Two steps alternate, as in the star algorithm of Kiveris et al.
    (2014), until the graph is a star forest. First, each task contracts its partition's edges in batches of
    `links_at_once`, which connects the parents of any node that has several. Then pointer jumping moves each node to
    its grandparent. Edges are only grouped by their larger endpoint, so the root of a huge component causes no skew.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, links_at_once):
            yield build_star_edges(batch[:, 0], batch[:, 1])

    while True:
        partitioned_edges = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = write_staging_table(
            partitioned_edges.mapInArrow(contract_edges, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(edges):
            return edges
        ancestors = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("grandparent"))
            .withColumnRenamed("node", "parent")
        )
        joined_df = HotKeys.find(edges, ["parent"]).join(edges, ancestors, "left")
        edges = joined_df.withColumn("parent", F.coalesce("grandparent", "parent"))


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "node", "is_child"
        )
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("is_child").alias("is_child")
    )
    return degrees.where(F.col("is_child") & (F.col("links") > 1)).isEmpty()
