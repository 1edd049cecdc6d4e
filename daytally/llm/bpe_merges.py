"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Each internal node stores the
minimum of its children, so the root is the leftmost pair of lowest rank. A merge updates three leaves, and each update
propagates to the root, so a piece of n bytes takes O(n log n) in the worst case.
"""

from dataclasses import dataclass

import numpy as np

REMOVED_TOKEN = -1
NO_RANK = 2**30
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_PAIR = NO_RANK << _POSITION_BITS
# Below this number of trees, NumPy overhead makes vectorized merging slower than pure Python.
_MIN_TREES_PER_BATCH = 16


@dataclass(frozen=True)
class Merges:
    """BPE merge rules: sorted pair keys (`pairs`), their `ranks`, and the merged token id for each rank (`made`)."""

    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build the merge table from (left, right, merged) token ids, highest priority first."""
        left, right, merged_ids = np.array(rules, np.int64).T
        return cls(*np.unique(_pair_key(left, right), return_index=True), merged_ids)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_key(left, right)
        indices = np.searchsorted(self.pairs, keys) % len(self.pairs)
        return np.where(self.pairs[indices] == keys, self.ranks[indices], NO_RANK)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece delimited by `offsets`. Returns the tokens and the updated piece offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            pieces = np.flatnonzero(heights == height)
            # Every row is padded with at least one REMOVED_TOKEN, which never matches a merge rule.
            columns = np.arange(2**height)
            valid_mask = columns < lengths[pieces, None]
            positions = (offsets[pieces, None] + columns)[valid_mask]
            rows = np.full(valid_mask.shape, REMOVED_TOKEN)
            rows[valid_mask] = symbols[positions]
            merge = (
                self._merge_together
                if len(pieces) >= _MIN_TREES_PER_BATCH
                else self._merge_in_turn
            )
            symbols[positions] = merge(rows)[valid_mask]
        keep_mask = symbols != REMOVED_TOKEN
        return symbols[keep_mask], np.append(0, np.cumsum(keep_mask))[offsets]

    def _merge_together(self, rows: np.ndarray) -> np.ndarray:
        """Run vectorized merging with one segment tree per row, applying one merge per active row at each step."""
        num_rows, width = rows.shape
        columns = np.arange(width)
        prev_links, next_links = (
            np.tile((columns + step) % width, (num_rows, 1)) for step in (-1, 1)
        )
        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = (
            self.rank(rows, np.roll(rows, -1, axis=1)) << _POSITION_BITS | columns
        )
        for level in (width >> step for step in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        active, nodes = np.arange(num_rows), trees.ravel()
        while len(active := active[trees[active, 1] < _NO_PAIR]):
            root = trees[active, 1]
            left = root & _POSITION_MASK
            prev_pos = prev_links[active, left]
            right = next_links[active, left]
            next_pos = next_links[active, right]
            rows[active, left], rows[active, right] = (
                self.made[root >> _POSITION_BITS],
                REMOVED_TOKEN,
            )
            next_links[active, left], prev_links[active, next_pos] = next_pos, left
            tree_offsets = active * 2 * width
            for leaf, rank in (
                (prev_pos, self.rank(rows[active, prev_pos], rows[active, left])),
                (left, self.rank(rows[active, left], rows[active, next_pos])),
                (right, NO_RANK),
            ):
                node = width + leaf
                min_value = rank << _POSITION_BITS | leaf
                for _ in range(1, width.bit_length()):
                    nodes[tree_offsets + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, nodes[tree_offsets + (node ^ 1)]
                    )
                nodes[tree_offsets + 1] = min_value
        return rows

    def _merge_in_turn(self, rows: np.ndarray) -> np.ndarray:
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        return np.array([_merge_one(row, ranks, self.made) for row in rows.tolist()])


def _merge_one(
    symbols: list[int], ranks: dict[int, int], merged_ids: np.ndarray
) -> list[int]:
    width = len(symbols)
    prev_links = [width - 1, *range(width - 1)]
    next_links = [*range(1, width), 0]
    tree = [_NO_PAIR] * (2 * width)

    def update(leaf: int) -> None:
        node = width + leaf
        tree[node] = (
            ranks.get(_pair_key(symbols[leaf], symbols[next_links[leaf]]), NO_RANK)
            << _POSITION_BITS
            | leaf
        )
        while node > 1 and tree[node >> 1] != (
            min_value := min(tree[node], tree[node ^ 1])
        ):
            node >>= 1
            tree[node] = min_value

    for leaf in range(width):
        update(leaf)
    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_links[left]
        symbols[left], symbols[right] = (
            int(merged_ids[tree[1] >> _POSITION_BITS]),
            REMOVED_TOKEN,
        )
        next_links[left], prev_links[next_links[right]] = next_links[right], left
        for leaf in (prev_links[left], left, right):
            update(leaf)
    return symbols


def _pair_key(left, right):
    """Pack two token ids (scalars or arrays) into a lookup key. The key is negative if either is `REMOVED_TOKEN`."""
    return left << _POSITION_BITS | right
