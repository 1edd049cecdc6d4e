"""In-memory k-d trees with median splits. `neighbors` uses them to define cells and to search within a cell.

A bounding box is `(low, high)`. A tree (`cuts`) is an array with one `(axis, threshold, left child)` row per node,
starting with the root. The right child immediately follows the left, and leaf nodes have `LEAF` as their axis.
"""

from collections.abc import Iterator

import numpy as np

LEAF = -1


def build_kd_tree(vectors: np.ndarray, leaf_size: int) -> np.ndarray:
    """Split on the highest-variance axis until each leaf has at most `leaf_size` vectors or only identical ones."""
    cuts = []
    indices_by_node = [np.arange(len(vectors))]
    for indices in indices_by_node:
        cuts.append((LEAF, 0.0, 0))
        if len(indices) > leaf_size:
            axis = (vectors[indices] - vectors[indices[0]]).var(0).argmax()
            values = vectors[indices, axis]
            unique_values, counts = np.unique(values, return_counts=True)
            if len(unique_values) > 1:
                threshold = unique_values[
                    np.abs(counts.cumsum()[:-1] - len(indices) / 2).argmin()
                ]
                cuts[-1] = (axis, threshold, len(indices_by_node))
                indices_by_node += [
                    indices[values <= threshold],
                    indices[values > threshold],
                ]
    return np.array(cuts, float)


def home_leaves(
    cuts: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the vectors it contains."""
    stack = [(0, np.arange(len(vectors)))]
    while stack:
        node, indices = stack.pop()
        axis, threshold, child = cuts[node]
        if axis == LEAF:
            yield node, indices
        else:
            is_left = vectors[indices, int(axis)] <= threshold
            stack += [
                (int(child), indices[is_left]),
                (int(child) + 1, indices[~is_left]),
            ]


def find_leaves_within_radius(
    cuts: np.ndarray,
    box: tuple[np.ndarray, np.ndarray],
    vectors: np.ndarray,
    sq_radii: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf of the tree over `box` with the indices of the vectors whose search radius overlaps it.

    The caller may shrink the squared radii, `sq_radii`, in place between leaves.
    """
    stack = [
        (0, *box, np.arange(len(vectors)), squared_distances_to_box(vectors, *box))
    ]
    while stack:
        node, low, high, indices, sq_distances = stack.pop()
        within_radius = sq_distances < sq_radii[indices]
        indices = indices[within_radius]
        sq_distances = sq_distances[within_radius]
        if not len(indices):
            continue
        axis = int(cuts[node, 0])
        threshold = cuts[node, 1]
        child = int(cuts[node, 2])
        if axis == LEAF:
            yield node, indices
            continue
        values = vectors[indices, axis]
        is_split_axis = np.arange(len(low)) == axis
        off_axis_sq_distances = sq_distances - np.square(
            values - values.clip(low[axis], high[axis])
        )
        child_boxes = (low, np.where(is_split_axis, threshold, high)), (
            np.where(is_split_axis, threshold, low),
            high,
        )
        for offset, (child_low, child_high) in enumerate(child_boxes):
            child_sq_distances = off_axis_sq_distances + np.square(
                values - values.clip(child_low[axis], child_high[axis])
            )
            stack.append(
                (child + offset, child_low, child_high, indices, child_sq_distances)
            )


def squared_distances_to_box(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each vector to a bounding box."""
    deltas = vectors - vectors.clip(low, high)
    return np.einsum("ij,ij->i", deltas, deltas)
