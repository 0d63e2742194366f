"""Jaccard set similarity join using a tree of bitmap signatures.

Each leaf holds one set and a bitmap with a bit set for each key. Each internal node holds the OR
of its children's bitmaps and the range of their set sizes. The overlap of two sets is at most the
number of bits their ancestors share, plus the keys lost to bit collisions. The traversal descends
through node pairs and prunes a pair when this bound is too low or when all sets under both nodes
are already connected. It therefore returns a spanning forest of the similarity graph, not every edge.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from trophylake.llm.words import owners

_BITS_PER_KEY = 16
_BITMAP_WORDS_PER_BATCH = 1 << 17
_MIXED = -1
_SIZE_SENTINEL = 1 << 40


class SignatureTree:
    """An array-backed complete binary tree: the root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``sets`` are sorted arrays of distinct keys. Sets with the same label in ``components`` are already
    connected. If ``sides`` contains both 0 and 1, each side forms a subtree and only cross-side pairs are compared.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], components: np.ndarray, sides: np.ndarray
    ):
        sizes = np.array([len(keys) for keys in sets])
        size_order = np.argsort(sizes, kind="stable")
        indices_by_side = [
            size_order[sides[size_order] == side] for side in np.unique(sides)
        ]
        leaves_per_side = 1 << (max(map(len, indices_by_side)) - 1).bit_length()
        self._sets = sets
        self._first_leaf = leaves_per_side * len(indices_by_side)
        self._roots = (1, 1) if len(indices_by_side) == 1 else (2, 3)
        self.compared = 0

        leaf_idx = np.empty(len(sets), np.int64)
        for side_idx, set_indices in enumerate(indices_by_side):
            leaf_idx[set_indices] = (
                self._first_leaf
                + side_idx * leaves_per_side
                + np.arange(len(set_indices))
            )
        num_words = 1 << (int(sizes.mean()) * _BITS_PER_KEY // 64).bit_length()
        bit_positions = np.concatenate(sets) % (64 * num_words)
        self._bitmaps = np.zeros((2 * self._first_leaf, num_words), np.uint64)
        bit_masks = np.uint64(1) << (bit_positions % 64).view(np.uint64)
        np.bitwise_or.at(
            self._bitmaps.reshape(-1),
            leaf_idx[owners(sizes)] * num_words + bit_positions // 64,
            bit_masks,
        )

        collisions = sizes - np.bitwise_count(self._bitmaps[leaf_idx]).sum(
            axis=1, dtype=np.int64
        )
        self._set_at = self._on_leaves(leaf_idx, np.arange(len(sets)), -1)
        self._component = self._on_leaves(
            leaf_idx, np.unique(components, return_inverse=True)[1], _MIXED
        )
        self._smallest = self._summarise(
            self._on_leaves(leaf_idx, sizes, _SIZE_SENTINEL), np.minimum
        )
        self._largest = self._summarise(self._on_leaves(leaf_idx, sizes, 0), np.maximum)
        self._hidden = self._summarise(
            self._on_leaves(leaf_idx, collisions, 0), np.maximum
        )
        self._summarise(self._bitmaps, np.bitwise_or)
        self._summarise(self._component, _common_or_mixed)

    def links(self, threshold_pct: int) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that connect all set pairs with at least ``threshold_pct`` percent similarity."""
        batch_size = max(1, _BITMAP_WORDS_PER_BATCH // self._bitmaps.shape[1])
        stack = [np.array(self._roots)[:, None]]
        while stack:
            pairs = stack.pop()
            pairs = pairs[:, _common_or_mixed(*self._component[pairs]) == _MIXED]
            pairs = pairs[
                :,
                is_similar(
                    self._most_overlap(*pairs), *self._smallest[pairs], threshold_pct
                ),
            ]
            if not pairs.size:
                continue
            if pairs[0, 0] >= self._first_leaf:
                yield from self._verify(pairs, threshold_pct)
                continue
            children = (
                2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
            ).reshape(2, -1)
            children = children[:, children[0] <= children[1]]
            stack += [
                children[:, start : start + batch_size]
                for start in range(0, children.shape[1], batch_size)
            ]

    def _most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common_bits = np.bitwise_count(self._bitmaps[left] & self._bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        collisions = np.minimum(self._hidden[left], self._hidden[right])
        return np.minimum(
            common_bits + collisions,
            np.minimum(self._largest[left], self._largest[right]),
        )

    def _verify(
        self, pairs: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, int]]:
        labels = self._component
        for left, right in pairs.T.tolist():
            if labels[left] == labels[right]:
                continue
            self.compared += 1
            left_set = self._sets[self._set_at[left]]
            right_set = self._sets[self._set_at[right]]
            overlap = np.count_nonzero(
                right_set.take(np.searchsorted(right_set, left_set), mode="clip")
                == left_set
            )
            if is_similar(overlap, len(left_set), len(right_set), threshold_pct):
                labels[labels == labels[left]] = labels[right]
                yield self._set_at[left], self._set_at[right]
        self._summarise(labels, _common_or_mixed)

    def _on_leaves(
        self, leaf_idx: np.ndarray, values: np.ndarray, fill_value: int
    ) -> np.ndarray:
        nodes = np.full(2 * self._first_leaf, fill_value)
        nodes[leaf_idx] = values
        return nodes

    def _summarise(self, nodes: np.ndarray, combine) -> np.ndarray:
        """Aggregate leaf values into the internal nodes, bottom-up and in place."""
        level_start = self._first_leaf
        while level_start > 1:
            nodes[level_start // 2 : level_start] = combine(
                nodes[level_start : 2 * level_start : 2],
                nodes[level_start + 1 : 2 * level_start : 2],
            )
            level_start //= 2
        return nodes


def is_similar(overlap, left_size, right_size, threshold_pct: int):
    """Check for Jaccard similarity of at least ``threshold_pct`` percent in integer arithmetic; also accepts arrays and Columns."""
    return overlap * (100 + threshold_pct) >= (left_size + right_size) * threshold_pct


def _common_or_mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(left == right, left, _MIXED)
