"""Inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Each query term has a cursor into its posting list. With the cursors sorted by item, the *pivot* is
the first item at which the sum of the lists' upper bounds reaches the threshold. If the sum of the
block upper bounds at the pivot is below the threshold, those blocks are skipped. Otherwise, the
items from the pivot to the nearest block end are scored in one batch. Results are identical to an
exhaustive search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from twinledger.llm.arrays import offsets_to_row_indices, concat_ranges, run_offsets

BLOCK_POSTINGS = 64
# Round scores so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 9
_SCORE_RESOLUTION = 10.0**-_DECIMALS
_SCORE_TOLERANCE = 0.6 * _SCORE_RESOLUTION


class SparseEntries(NamedTuple):
    """A sparse matrix in COO format, with one row per item or query and one column per term."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index scored by dot product. Weights must be positive and terms unique per row."""

    def __init__(
        self,
        items: SparseEntries,
        n_items: int,
        n_terms: int,
        block_size: int = BLOCK_POSTINGS,
    ):
        # Each posting list ends with a zero-weight sentinel that sorts after every real item.
        self._end = n_items
        keys = np.append(
            self._key(items.terms, items.rows), self._key(np.arange(n_terms), n_items)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.append(items.weights, np.zeros(n_terms))[order]
        terms, self._items = np.divmod(self._keys, n_items + 1)
        list_offsets = run_offsets(terms)
        block_offsets = np.append(
            np.flatnonzero(concat_ranges(0, np.diff(list_offsets)) % block_size == 0),
            len(keys),
        )
        self._list_starts = list_offsets[:-1]
        self._list_max = np.maximum.reduceat(self._weights, list_offsets[:-1])
        self._block_of = offsets_to_row_indices(block_offsets)
        self._block_max = np.maximum.reduceat(self._weights, block_offsets[:-1])
        self._block_last = self._items[block_offsets[1:] - 1]

    def above(
        self, queries: SparseEntries, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, item, score)`` at or above ``threshold``, which must be positive."""
        thresholds = np.full(queries.rows.max(initial=0) + 1, threshold)
        for hits in self._search(queries, thresholds):
            yield from zip(*(column.tolist() for column in hits))

    def nearest(
        self, queries: SparseEntries, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` items and scores per query, breaking ties by lowest item index.

        If fewer than ``k`` items share a term with the query, pad with item -1 and score 0.
        """
        items = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        thresholds = np.full(n_queries, _SCORE_RESOLUTION)
        for query, item, score in self._search(queries, thresholds):
            hit_queries = query[run_offsets(query)[:-1]]
            query = np.append(query, np.repeat(hit_queries, k))
            item = np.append(item, items[hit_queries])
            score = np.append(score, scores[hit_queries])
            order = np.lexsort((item, -score, query))
            top_k = order[run_offsets(query[order])[:-1, None] + np.arange(k)]
            items[hit_queries], scores[hit_queries] = item[top_k], score[top_k]
            thresholds[hit_queries] = scores[hit_queries, -1] + _SCORE_RESOLUTION
        return items, scores

    def _key(self, terms: np.ndarray, items: np.ndarray | int) -> np.ndarray:
        return terms * (self._end + 1) + items

    def _search(
        self, queries: SparseEntries, thresholds: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of ``[queries, items, scores]`` in ascending item order per query.

        The caller may raise ``thresholds`` in place between batches.
        """
        query, term, weight = queries
        cursors = self._list_starts[term]
        while len(active := np.flatnonzero(self._items[cursors] < self._end)):
            order = active[
                np.argsort(
                    self._key(query, self._items[cursors])[active], kind="stable"
                )
            ]
            query = query[order]
            term = term[order]
            weight = weight[order]
            cursors = cursors[order]
            item = self._items[cursors]
            group_offsets = run_offsets(query)
            group_starts = group_offsets[:-1]
            group = offsets_to_row_indices(group_offsets)
            min_score = thresholds[query[group_starts]] - _SCORE_TOLERANCE

            term_bound = weight * self._list_max[term]
            cum_bound = np.cumsum(term_bound)
            meets_threshold = (
                cum_bound
                >= (min_score + cum_bound[group_starts] - term_bound[group_starts])[
                    group
                ]
            )
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, item, self._end), group_starts
            )
            up_to_pivot = item <= pivot[group]
            self._advance(cursors, term, pivot[group])

            block = self._block_of[cursors]
            block_bound = np.add.reduceat(
                up_to_pivot * weight * self._block_max[block], group_starts
            )
            should_score = block_bound >= min_score
            block_end = self._block_last[block] + 1
            stop = np.minimum.reduceat(
                np.where(up_to_pivot | should_score[group], block_end, item),
                group_starts,
            )
            start = cursors.copy()
            self._advance(cursors, term, np.minimum(stop, self._end)[group])
            scored = self._scores(
                query, weight, start, (cursors - start) * should_score[group]
            )
            if len(
                hits := np.flatnonzero(
                    scored[2] >= thresholds[scored[0]] - _SCORE_TOLERANCE
                )
            ):
                yield [column[hits] for column in scored]

    def _scores(
        self,
        query: np.ndarray,
        weight: np.ndarray,
        start: np.ndarray,
        count: np.ndarray,
    ) -> list[np.ndarray]:
        """Return ``[queries, items, scores]``, summing ``count`` postings from each ``start``."""
        postings = concat_ranges(start, count)
        keys = self._key(np.repeat(query, count), self._items[postings])
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        scores = np.bincount(
            inverse, np.repeat(weight, count) * self._weights[postings]
        )
        return [*np.divmod(unique_keys, self._end + 1), scores.round(_DECIMALS)]

    def _advance(
        self, cursors: np.ndarray, terms: np.ndarray, targets: np.ndarray
    ) -> None:
        lagging = np.flatnonzero(self._items[cursors] < targets)
        cursors[lagging] = np.searchsorted(
            self._keys, self._key(terms[lagging], targets[lagging])
        )
