"""Test block-max WAND against brute-force scoring."""

from __future__ import annotations

import numpy as np
import pytest

from twinledger.llm.wand import BlockMaxIndex, SparseEntries


def to_sparse_entries(matrix: np.ndarray) -> SparseEntries:
    rows, terms = np.nonzero(matrix)
    return SparseEntries(rows, terms, matrix[rows, terms])


@pytest.mark.parametrize("n_items", [0, 3, 400])
@pytest.mark.parametrize("block", [1, 4, 16])
def test_pruned_search_matches_brute_force(n_items, block):
    rng = np.random.default_rng(block)
    # Use few distinct weights to produce many ties. The first terms occur in most rows.
    items, queries = (
        rng.integers(1, 4, (n_rows, 30))
        * (rng.random((n_rows, 30)) < 0.8 / np.arange(1, 31))
        / 10
        for n_rows in (n_items, 200)
    )
    index = BlockMaxIndex(to_sparse_entries(items), n_items, 30, block)
    scores = (queries @ items.T).round(9)
    expected = [(*cell, scores[cell]) for cell in zip(*np.nonzero(scores >= 0.12))]
    assert sorted(index.above(to_sparse_entries(queries), 0.12)) == expected
    for query_scores, top_ids, top_scores in zip(
        scores, *index.nearest(to_sparse_entries(queries), len(queries), 5)
    ):
        expected_ids = [
            item
            for item in np.argsort(-query_scores, kind="stable")[:5]
            if query_scores[item]
        ]
        assert top_ids[top_ids >= 0].tolist() == expected_ids
        assert top_scores[top_ids >= 0].tolist() == query_scores[expected_ids].tolist()
