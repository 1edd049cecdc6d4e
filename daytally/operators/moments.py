"""Sums of products: sufficient statistics for correlation, regression and principal component analysis."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daytally.functions.wide import quoted
from daytally.operators.matrices import flatten_lists, parent_row_indices


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (sums of products of deviations from the means)."""

    count: int
    means: np.ndarray
    scatter: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute `Moments` for up to a few dozen non-null columns, in one aggregation that returns a single row."""
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    count, sums, has_variance, products = (
        df.selectExpr(
            *[
                f"cast({quoted(name)} AS double) AS x{i}"
                for i, name in enumerate(columns)
            ]
        )
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'sum(x{i})' for i in indices)})",
            f"array({', '.join(f'min(x{i}) < max(x{i})' for i in indices)})",
            f"array({', '.join(f'sum(x{i} * x{j})' for i, j in pairs)})",
        )
        .first()
    )
    scatter = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(pairs, products):
        if has_variance[i] and has_variance[j]:
            # The terms are large and nearly equal, so subtract them as fractions to avoid further rounding error.
            scatter[i, j] = scatter[j, i] = (
                Fraction(product) - Fraction(sums[i]) * Fraction(sums[j]) / count
            )
    return Moments(
        count, np.array(sums) / count if count else np.zeros(len(columns)), scatter
    )


def sparse_cross_products(df: DataFrame, width: int) -> DataFrame:
    """Compute the upper triangle of X'X for sparse rows with ascending `positions` below `width` and their `values`.

    Returns one row per co-occurring pair of positions `a` < `b`, with its co-occurrence count (`together`) and sum of
    `products`. Each task aggregates its rows into one matrix, so shuffle size depends on the width, not the row count.
    """
    partial_sums_df = df.select("positions", "values").mapInArrow(
        partial(_sum_cross_products, width=width),
        "a int, b int, together bigint, products double",
    )
    return (
        partial_sums_df.groupBy("a", "b")
        .sum("together", "products")
        .toDF("a", "b", "together", "products")
    )


def _sum_cross_products(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros(width * width, np.int64)
    products = np.zeros(width * width)
    for batch in batches:
        positions = flatten_lists(batch["positions"])
        values = flatten_lists(batch["values"]).astype(float)
        row_indices = np.append(parent_row_indices(batch["positions"]), -1)
        # Pair each cell with the cell at offset 1 in the same row, then offset 2, until the longest row is exhausted.
        left = right = np.arange(len(positions))
        while len(left):
            same_row = row_indices[left] == row_indices[right + 1]
            left, right = left[same_row], right[same_row] + 1
            flat_indices = positions[left] * width + positions[right]
            np.add.at(pair_counts, flat_indices, 1)
            np.add.at(products, flat_indices, values[left] * values[right])
    nonzero_indices = np.flatnonzero(pair_counts).astype(np.int32)
    a, b = np.divmod(nonzero_indices, width)
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "together": pair_counts[nonzero_indices],
            "products": products[nonzero_indices],
        }
    )
