"""Tests for approximate nearest neighbour search against brute-force distances."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import write_tables
from twinledger.llm import neighbours, queries
from twinledger.llm.kd_tree import KdTree
from twinledger.llm.projected_search import ProjectedIndex, SearchConfig


def test_recall_over_many_shards_and_blocks(spark, samples, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 100_000)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1000)
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 3)
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    neighbours_pdf = queries.embedding_neighbours(
        spark, str(samples / "sf0.1")
    ).toPandas()
    hits = 0
    for query_id in range(0, len(points), 100):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        top_k = neighbours_pdf[neighbours_pdf.query_id == query_id].sort_values("rank")
        assert (
            top_k["rank"].tolist() == list(range(1, 11))
            and top_k.score.is_monotonic_increasing
        )
        assert top_k.score.tolist() == pytest.approx(
            distances[top_k.vec_id].tolist(), rel=1e-14
        )
        hits += len(set(top_k.vec_id) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.9 * len(neighbours_pdf)


def test_early_termination_skips_most_clustered_points():
    rng = np.random.default_rng(0)
    ids = np.arange(20_000)
    points = rng.normal(size=(200, 32))[ids % 200] + rng.normal(0, 0.1, (len(ids), 32))
    result = ProjectedIndex(SearchConfig(), points, ids).nearest(points[:50], ids[:50])
    ground_truth = [
        np.argsort(np.linalg.norm(points - query, axis=1))[1:11]
        for query in points[:50]
    ]
    assert np.mean([np.isin(*pair) for pair in zip(ground_truth, result.ids)]) >= 0.95
    assert result.verified < 0.1 * 50 * len(ids)


@pytest.mark.parametrize("count", [1, 2, 3, 64, 65, 777])
def test_kd_tree_visits_each_point_within_radius_once(count):
    rng = np.random.default_rng(count)
    points = rng.integers(0, 20, (count, 3))
    query_points = rng.uniform(-5, 25, (40, 3))
    squared_radii = np.append(rng.uniform(0, 30, 39), np.inf)
    visit_counts = np.zeros((40, count), int)
    for query_indices, point_indices in KdTree(points, 2).browse(
        query_points, squared_radii
    ):
        visit_counts[np.ix_(query_indices, point_indices)] += 1
    in_radius = (
        np.square(query_points[:, None] - points).sum(axis=2) <= squared_radii[:, None]
    )
    assert (
        visit_counts[in_radius].all()
        and visit_counts.max() == 1
        and visit_counts.mean() < in_radius.mean() + 0.2
    )


def test_query_results_are_independent_of_batching():
    points = np.random.default_rng(0).normal(size=(3000, 12))
    ids = np.arange(3000)
    index = ProjectedIndex(SearchConfig(confidence=0.3, leaf_points=8), points, ids)
    unbatched_ids = [
        index.nearest(points[[query_id]], ids[[query_id]]).ids[0]
        for query_id in range(20)
    ]
    assert (index.nearest(points[:20], ids[:20]).ids == unbatched_ids).all()


def test_stopping_ratio_matches_chi_squared_quantile():
    assert SearchConfig(confidence=0.95, projections=8).stopping_ratio == pytest.approx(
        15.507, abs=1e-3
    )


def test_breaks_ties_between_duplicates_by_smallest_id():
    points = np.full((1000, 5), 0.1)
    ids = np.arange(1000)[::-1]
    result = ProjectedIndex(SearchConfig(k=3), points, ids).nearest(
        points[:1], np.array([1])
    )
    assert result.ids.tolist() == [[0, 2, 3]]


def test_ignores_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (9, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (5, [1.0]), (-100, [1.0, 0.0, 0.0])]
    rows += [(100 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    neighbours_df = queries.embedding_neighbours(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 9, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 7, 2.0),
    ]
