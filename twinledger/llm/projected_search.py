"""Nearest neighbour search within one shard, using a kd-tree over Gaussian random projections.

The squared distance between two projected points, divided by their true squared distance, follows
a chi-square distribution. The search terminates early once it passes a projected distance that a
closer point is unlikely to exceed (Sun, Wang, Qin, Zhang and Lin, "SRS", 2014).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import exp, factorial

import numpy as np

from twinledger.llm.kd_tree import KdTree


@dataclass(frozen=True)
class SearchConfig:
    """Settings to find each true top-``k`` neighbour with probability at least ``confidence``."""

    k: int = 10
    confidence: float = 0.95
    projections: int = 8
    leaf_points: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            self.k < 1
            or not 0 < self.confidence < 1
            or self.projections not in range(2, 65, 2)
        ):
            raise ValueError(
                "need k from 1, a confidence below 1, and 2, 4, ... 64 projections"
            )
        if self.leaf_points < 2:
            raise ValueError("a leaf must be allowed at least two points")

    @cached_property
    def stopping_ratio(self) -> float:
        """Chi-square quantile, by bisection on the closed-form CDF for even degrees of freedom."""
        low, high = 0.0, 500.0
        while high - low > 1e-9:
            half_mid = (low + high) / 4
            tail_prob = exp(-half_mid) * sum(
                half_mid**n / factorial(n) for n in range(self.projections // 2)
            )
            low, high = (
                (2 * half_mid, high)
                if 1 - tail_prob < self.confidence
                else (low, 2 * half_mid)
            )
        return high


class ProjectedIndex:
    """Search index over the points of one shard, reusable across query batches."""

    def __init__(self, config: SearchConfig, points: np.ndarray, ids: np.ndarray):
        self._search = config
        self._points = points
        self._ids = ids
        shape = points.shape[1], config.projections
        self._basis = np.random.default_rng(config.seed).normal(size=shape)
        self._tree = KdTree(points @ self._basis, config.leaf_points)

    def nearest(self, queries: np.ndarray, query_ids: np.ndarray) -> Neighbours:
        """Verify each query's candidates leaf by leaf until the stopping criterion is met."""
        neighbours = Neighbours(queries, query_ids, self._search.k)
        squared_radii = np.full(len(queries), np.inf)
        for query_indices, point_indices in self._tree.browse(
            queries @ self._basis, squared_radii
        ):
            neighbours.verify(
                query_indices, self._points[point_indices], self._ids[point_indices]
            )
            kth_distances = neighbours.distances[query_indices, -1]
            squared_radii[query_indices] = (
                self._search.stopping_ratio * kth_distances**2
                + neighbours.slack[query_indices]
            )
        return neighbours


class Neighbours:
    """Running top k per query, by exact distance then id. Empty slots have infinite distance."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self._queries = queries
        self._query_ids = query_ids
        self._norms = np.square(queries).sum(axis=1)
        # Upper bound on the rounding error of a squared distance computed via a matrix product.
        self.slack = 1e-12 * self._norms
        self.distances = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.verified = 0

    def verify(
        self, query_indices: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> None:
        """Prefilter points with a matrix product, then update the top k using exact distances."""
        self.verified += len(query_indices) * len(points)
        squared_norm_sums = self._norms[query_indices, None] + np.square(points).sum(
            axis=1
        )
        lower_bounds = (
            squared_norm_sums * (1 - 1e-12)
            - 2 * self._queries[query_indices] @ points.T
        )
        is_candidate = ~(lower_bounds > self.distances[query_indices, -1:] ** 2) & (
            ids != self._query_ids[query_indices, None]
        )
        has_candidates = is_candidate.any(axis=1)
        query_indices, (query_pos, point_pos) = query_indices[
            has_candidates
        ], np.nonzero(is_candidate[has_candidates])
        exact_distances = np.full((len(query_indices), len(points)), np.inf)
        exact_distances[query_pos, point_pos] = np.linalg.norm(
            self._queries[query_indices[query_pos]] - points[point_pos], axis=1
        )
        merged_distances = np.hstack([self.distances[query_indices], exact_distances])
        merged_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, exact_distances.shape)]
        )
        top_k = np.lexsort((merged_ids, merged_distances))[:, : self.ids.shape[1]]
        self.distances[query_indices] = np.take_along_axis(
            merged_distances, top_k, axis=1
        )
        self.ids[query_indices] = np.take_along_axis(merged_ids, top_k, axis=1)
