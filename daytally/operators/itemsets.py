"""Exact level-wise frequent itemset mining.

Baskets are packed once into a bitmap per frequent item, in blocks of bounded size. Each level's itemsets stay in a
table and are cogrouped with the blocks in chunks. Each task counts the support of its itemsets' one-item extensions and
shuffles only those counts. FP-growth would instead send all baskets with a common item, such as sleep, to one task.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.matrices import flatten_lists, parent_row_indices, to_matrix
from daytally.sources.scratch import materialize

SETS_PER_TASK = 20_000
BASKETS_PER_TASK = 1_000_000


def frequent_itemsets(
    baskets_df: DataFrame,
    width: int,
    min_count: int,
    sets_per_task: int = SETS_PER_TASK,
    baskets_per_task: int = BASKETS_PER_TASK,
) -> DataFrame:
    """Return every itemset contained in at least `min_count` baskets, as ascending `items` with its `count`.

    A basket's `items` are distinct integers in [0, `width`). The baskets are read three times, so they should be
    materialized.
    """
    item_counts_df = (
        baskets_df.select(F.explode("items").alias("item")).groupBy("item").count()
    )
    level_df = materialize(
        item_counts_df.where(F.col("count") >= min_count).select(
            F.array("item").alias("items"), "count"
        )
    )
    # Collects at most `width` rows.
    items = np.array(sorted(row.items[0] for row in level_df.collect()), np.int32)

    num_blocks = max(1, math.ceil(baskets_df.count() / baskets_per_task))
    bitmaps_df = baskets_df.mapInArrow(
        partial(_pack_bitmaps, items=items, width=width), "bitmaps binary"
    )
    bitmaps_df = materialize(
        bitmaps_df.withColumn(
            "block", F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(num_blocks))
        )
    )

    def extend_itemsets(chunk: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _count_extensions(chunk, block, items)
            if len(chunk)
            else chunk.select(["items", "count"])
        )

    level_dfs = [level_df]
    while num_chunks := math.ceil(level_df.count() / sets_per_task):
        itemsets_df = level_df.select(
            "*",
            F.pmod(F.hash("items"), F.lit(num_chunks)).alias("chunk"),
            _explode_range(num_blocks).alias("block"),
        )
        replicated_bitmaps_df = bitmaps_df.withColumn(
            "chunk", _explode_range(num_chunks)
        )
        cogrouped = itemsets_df.groupBy("block", "chunk").cogroup(
            replicated_bitmaps_df.groupBy("block", "chunk")
        )
        grouped_counts = cogrouped.applyInArrow(
            extend_itemsets, "items array<int>, count bigint"
        ).groupBy("items")
        level_df = materialize(
            grouped_counts.agg(F.sum("count").alias("count")).where(
                F.col("count") >= min_count
            )
        )
        level_dfs.append(level_df)
    return reduce(DataFrame.union, level_dfs)


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _pack_bitmaps(
    batches: Iterator[pa.RecordBatch], items: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        membership = np.zeros((width, -(-batch.num_rows // 64) * 64), bool)
        membership[
            flatten_lists(batch["items"]), parent_row_indices(batch["items"])
        ] = True
        yield pa.record_batch(
            {"bitmaps": [np.packbits(membership[items], axis=1).tobytes()]}
        )


def _count_extensions(chunk: pa.Table, block: pa.Table, items: np.ndarray) -> pa.Table:
    """Count the support in `block` of each itemset in `chunk`, extended by each of `items` greater than its last."""
    itemsets = to_matrix(chunk["items"])
    counts = np.zeros((len(itemsets), len(items)), np.int64)
    for packed in block["bitmaps"]:
        bitmaps = np.frombuffer(packed.as_py(), np.uint64).reshape(len(items), -1)
        itemset_bitmaps = reduce(
            np.bitwise_and,
            (bitmaps[indices] for indices in np.searchsorted(items, itemsets).T),
        )
        for column, item in enumerate(items):
            extendable = itemsets[:, -1] < item
            counts[extendable, column] += np.bitwise_count(
                itemset_bitmaps[extendable] & bitmaps[column]
            ).sum(1, np.int64)
    rows, columns = np.nonzero(counts)
    extensions = np.column_stack([itemsets[rows], items[columns]])
    extension_lists = pa.FixedSizeListArray.from_arrays(
        pa.array(extensions.ravel()), extensions.shape[1]
    ).cast(pa.list_(pa.int32()))
    return pa.table({"items": extension_lists, "count": counts[rows, columns]})
