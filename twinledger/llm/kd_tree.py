"""An array-backed kd-tree with nearest-first leaf traversal for batches of query points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from twinledger.llm.arrays import run_offsets

_ROOT = 1


class KdTree:
    """A kd-tree that splits each node at the median of its widest axis.

    Node ``n`` has children ``2n`` and ``2n + 1``. Requires at least one point and ``leaf_points >= 2``.
    """

    def __init__(self, points: np.ndarray, leaf_points: int):
        self._first_leaf = 1 << ((len(points) - 1) // leaf_points).bit_length()
        self._low, self._high = np.zeros((2, 2 * self._first_leaf, points.shape[1]))
        self._rows = {_ROOT: np.arange(len(points))}
        for node in range(_ROOT, 2 * self._first_leaf):
            node_points = points[self._rows[node]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                axis = (self._high[node] - self._low[node]).argmax()
                mid = len(node_points) // 2
                rows = self._rows.pop(node)[np.argpartition(node_points[:, axis], mid)]
                self._rows[2 * node], self._rows[2 * node + 1] = rows[:mid], rows[mid:]

    def browse(
        self, queries: np.ndarray, sq_radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(query indices, leaf row indices)`` pairs. No query visits a leaf twice.

        Each query visits all leaves within squared distance ``sq_radius``, which the caller may
        reduce in place during iteration. Each step expands a query's nearest pending nodes, twice as
        many as in the previous step, and descends into children within the same distance cutoff.
        """
        query_idx = np.arange(len(queries))
        nodes = np.full(len(queries), _ROOT)
        sq_dist = self._squared_gaps(queries, nodes)
        n_expand = 1
        while len(active_idx := np.flatnonzero(sq_dist <= sq_radius[query_idx])):
            order = active_idx[np.lexsort((sq_dist[active_idx], query_idx[active_idx]))]
            query_idx = query_idx[order]
            nodes = nodes[order]
            sq_dist = sq_dist[order]
            runs = run_offsets(query_idx)
            cutoff = np.zeros(len(queries))
            cutoff[query_idx[runs[:-1]]] = sq_dist[
                np.minimum(runs[:-1] + n_expand, runs[1:]) - 1
            ]
            query_idx, nodes, sq_dist = self._descend(
                queries, cutoff, query_idx, nodes, sq_dist
            )

            is_deferred = sq_dist > cutoff[query_idx]
            ready_idx = np.flatnonzero(~is_deferred)
            ready_idx = ready_idx[np.argsort(nodes[ready_idx], kind="stable")]
            for start, stop in pairwise(run_offsets(nodes[ready_idx])):
                leaf_queries = query_idx[ready_idx[start:stop]]
                if len(
                    leaf_queries := leaf_queries[
                        sq_dist[ready_idx[start:stop]] <= sq_radius[leaf_queries]
                    ]
                ):
                    yield leaf_queries, self._rows[nodes[ready_idx[start]]]
            query_idx = query_idx[is_deferred]
            nodes = nodes[is_deferred]
            sq_dist = sq_dist[is_deferred]
            n_expand = min(2 * n_expand, self._first_leaf)

    def _descend(
        self,
        queries: np.ndarray,
        cutoff: np.ndarray,
        query_idx: np.ndarray,
        nodes: np.ndarray,
        sq_dist: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Expand internal nodes into their children until none remains within its query's cutoff."""
        frontier = []
        while len(nodes):
            expand_mask = (nodes < self._first_leaf) & (sq_dist <= cutoff[query_idx])
            frontier.append(
                (query_idx[~expand_mask], nodes[~expand_mask], sq_dist[~expand_mask])
            )
            query_idx = np.repeat(query_idx[expand_mask], 2)
            nodes = (2 * nodes[expand_mask, None] + (0, 1)).ravel()
            sq_dist = self._squared_gaps(queries[query_idx], nodes)
        return map(np.concatenate, zip(*frontier))

    def _squared_gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the corresponding node's bounding box."""
        return np.square(points - points.clip(self._low[nodes], self._high[nodes])).sum(
            axis=1
        )
