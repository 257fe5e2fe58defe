"""Connected components and greedy matching over edge lists.

Both algorithms shrink the graph in distributed passes, materializing each to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from twinledger.operators.frames import union_by_name
from twinledger.operators.skew import hot_keys, split_join, top_n_per_group
from twinledger.sources.scratch import materialize

# Maximum number of pairs per component that a task processes in one pass.
MAX_PAIRS_PER_PASS = 100_000
# A pass has stalled on chains of pairs if more than this fraction of the pairs remains.
_STALL_THRESHOLD = 0.75
_PAIR_COLUMNS = ("cost", "left", "right")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by a representative node.

    ``edge_list`` must have two columns of the same type. Each pass rehashes the nodes and merges
    each into its min-hash neighbour. This removes a constant fraction of the nodes on any graph,
    so the number of passes is logarithmic in the graph size
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edge_list.toDF("left", "right"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = materialize(
            split_join(mapping, final_labels, "component", "left").select(
                "node", coalesce("final", "component").alias("component")
            )
        )
    return components


def greedy_matching(
    pairs: DataFrame, pass_pairs: int = MAX_PAIRS_PER_PASS
) -> DataFrame:
    """Greedily match distinct pairs in (cost, left, right) order, using each id at most once.

    A pair that ranks first for both of its ids is always accepted, so all such mutual best pairs
    are matched at once. This usually eliminates most pairs, but only two per pass along a chain.
    After a stalled pass, components run in parallel, each processing its first ``pass_pairs``
    pairs sequentially. Those pairs do not depend on later pairs or on other components.
    """
    remaining, accepted = materialize(pairs), []
    remaining_count = remaining.count()
    stalled = False
    while remaining_count or not accepted:
        if stalled and "component" not in remaining.columns:
            remaining = materialize(_with_components(remaining))
        matches = (
            _match_sequentially(remaining, pass_pairs)
            if stalled
            else _find_mutual_best_pairs(remaining)
        )
        accepted.append(materialize(matches))
        remaining = materialize(_without_ids(remaining, accepted[-1]))
        previous_count = remaining_count
        remaining_count = remaining.count()
        stalled = not stalled and remaining_count > _STALL_THRESHOLD * previous_count
    return union_by_name(accepted)


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), side).alias("rank"), col(side).alias("node"))
        for side in ("left", "right")
    ]
    endpoints = edges.withColumn("node", explode(array("left", "right")))
    return endpoints.groupBy("node").agg(
        F.min(least(*hashed_nodes))["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between components, excluding self-loops."""
    endpoints = edges.withColumn("node", explode(array("left", "right")))
    return (
        split_join(endpoints, mapping, "node", "inner")
        .groupBy("left", "right")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where(col("low") != col("high"))
        .select(col("low").alias("left"), col("high").alias("right"))
        .distinct()
    )


def _with_components(pairs: DataFrame) -> DataFrame:
    left, right = (concat(lit(f"{side}:"), side) for side in ("left", "right"))
    components = connected_components(pairs.select(left, right))
    return split_join(pairs.withColumn("node", left), components, "node", "inner").drop(
        "node"
    )


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(
        posexplode(array("left", "right")).alias("side", "id"),
        struct("cost", "left", "right").alias("pair"),
    )
    best_pairs = (
        endpoints.groupBy("side", "id")
        .agg(F.min("pair").alias("pair"))
        .select("pair.*")
    )
    return (
        best_pairs.groupBy(*best_pairs.columns)
        .count()
        .where(col("count") == 2)
        .drop("count")
    )


def _match_sequentially(pairs: DataFrame, limit: int) -> DataFrame:
    def match_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matched_left, matched_right = set(), set()
        for batch in batches:
            accepted_indices = []
            for index, rank, left, right in batch[
                ["place", "left", "right"]
            ].itertuples():
                if rank == 1:
                    matched_left, matched_right = set(), set()
                if left not in matched_left and right not in matched_right:
                    matched_left.add(left)
                    matched_right.add(right)
                    accepted_indices.append(index)
            yield batch.loc[accepted_indices]

    top_pairs = top_n_per_group(
        pairs, "component", [col(name) for name in _PAIR_COLUMNS], limit, "place"
    )
    sorted_pairs = top_pairs.sortWithinPartitions("component", "place")
    return sorted_pairs.mapInPandas(match_partition, sorted_pairs.schema).select(
        *_PAIR_COLUMNS
    )


def _without_ids(pairs: DataFrame, accepted: DataFrame) -> DataFrame:
    unmatched = pairs
    for side in ("left", "right"):
        unmatched = split_join(
            unmatched, accepted.select(side), side, "left_anti", hot_keys(pairs, side)
        )
    return unmatched.select(*pairs.columns)
