"""A hierarchical index for Hamming search over 64-bit codes in Gray order (Tang et al., 2015)."""

from typing import NamedTuple

import numpy as np

from slatewise.operators.segmentation.components import union_components

_FANOUT = 4

# Approximate limit on the number of (query, node) pairs held in memory at once.
_MAX_FRONTIER_SIZE = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each unsigned code's position in the reflected Gray sequence, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _TreeLevel(NamedTuple):
    """One tree level. Each node covers ``span`` consecutive codes that match its ``pattern`` on the ``mask`` bits."""

    span: int
    mask: np.ndarray
    pattern: np.ndarray


class GrayIndex:
    """A tree over ``codes`` that are sorted by Gray rank within each group, so that neighbours share many bits.

    A shared bit is stored only in the highest node whose codes all share it. The masks along a root-to-leaf path are
    therefore disjoint and cover all 64 bits, and the per-node bit differences sum to the Hamming distance.
    """

    def __init__(self, codes: np.ndarray, group_ends: np.ndarray):
        self._codes = codes
        self._group_ends = group_ends
        self.levels = []
        span, ones, zeros = 1, codes, ~codes
        while len(ones) > 1:
            starts = np.arange(0, len(ones), _FANOUT)
            parent = np.arange(len(ones)) // _FANOUT
            parent_ones = np.bitwise_and.reduceat(ones, starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, starts)
            self.levels.insert(
                0,
                _TreeLevel(
                    span, (ones | zeros) & ~(parent_ones | parent_zeros)[parent], ones
                ),
            )
            span = span * _FANOUT
            ones = parent_ones
            zeros = parent_zeros
        self.levels.insert(0, _TreeLevel(span, ones | zeros, ones))

    def later_neighbours(
        self, queries: np.ndarray, max_distance: int, roots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair each query position with later ones in its group that are within ``max_distance`` and have another root.

        A node is pruned once its accumulated distance exceeds the limit, or if all its codes share the query's root.
        The second rule avoids pairwise comparison within dense clusters.
        """
        node = np.zeros_like(queries)
        distance = np.zeros(len(queries), np.uint8)
        for span, mask, pattern in self.levels:
            starts = np.arange(0, len(roots), span)
            min_root = np.minimum.reduceat(roots, starts)
            shared_root = np.where(
                min_root == np.maximum.reduceat(roots, starts), min_root, -1
            )

            children = _FANOUT * node[:, None] + np.arange(_FANOUT)
            range_start = queries[:, None] + 1
            range_end = self._group_ends[queries, None]
            in_range = np.maximum(children * span, range_start) < np.minimum(
                (children + 1) * span, range_end
            )
            parent = np.nonzero(in_range)[0]
            queries = queries[parent]
            node = children[in_range]
            distance = distance[parent] + np.bitwise_count(
                (self._codes[queries] ^ pattern[node]) & mask[node]
            )
            is_candidate = (distance <= max_distance) & (
                shared_root[node] != roots[queries]
            )
            queries = queries[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
        return queries, node

    def connect(self, max_distance: int) -> np.ndarray:
        """Label each position with the smallest position in its connected component.

        Two codes are linked if they are in the same group and differ by at most ``max_distance`` bits.
        """
        roots = positions = np.arange(len(self._codes))
        batch_ids = np.cumsum(self._group_ends - positions) // _MAX_FRONTIER_SIZE
        for queries in np.split(positions, np.flatnonzero(np.diff(batch_ids)) + 1):
            roots = union_components(
                roots, *self.later_neighbours(queries, max_distance, roots)
            )
        return roots
