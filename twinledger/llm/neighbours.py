"""Approximate nearest neighbour search by Euclidean distance, for queries against all rows."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from twinledger.llm.batches import configure_executors
from twinledger.llm.projected_search import ProjectedIndex, SearchConfig
from twinledger.operators.skew import get_shuffle_partitions, top_n_per_group
from twinledger.sources.scratch import materialize

# Vector components per row shard and per query block: 32 MB of doubles each.
# Each side is replicated for every partition of the other, so equal sizes minimize the shuffle.
SHARD_VALUES = 1 << 22
BLOCK_VALUES = 1 << 22
# Number of queries per batch when searching a shard's tree.
BATCH_QUERIES = 1024
# Minimum vector length used for sizing, since a search also stores one value per query and leaf.
_MIN_VALUES = 128
DEFAULT_SEARCH_CONFIG = SearchConfig()


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``distance`` for each query's neighbours.

    Rows are hash-partitioned into shards and queries into blocks by integer id, so duplicate
    vectors do not cause skew. Each block runs an approximate search against every shard
    (:mod:`.projected_search`), and the top k across shards are kept. Distances are exact, in double
    precision; ties go to the smaller id.

    A query never matches a row with the same id or a different vector length. Null ids, null or
    zero vectors, and vectors with a null or non-finite component are dropped. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    configure_executors(rows.sparkSession)
    points_df, queries_df = (
        materialize(_select_valid_vectors(df, id_col, vector_col))
        for df in (rows, queries)
    )
    n_shards = _parts(points_df, SHARD_VALUES)
    n_blocks = _parts(queries_df, BLOCK_VALUES)

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        replicated_df = df.withColumns(
            {
                "length": size("vector"),
                partition_col: pmod(xxhash64("id"), n_partitions).cast("int"),
            }
        ).withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
        keys = ("length", "shard", "block")
        return replicated_df.repartition(get_shuffle_partitions(df), *keys).groupBy(
            *keys
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return pa.table({})
        # Sort so that the tree, and therefore the result, does not depend on input row order.
        shard = shard.sort_by("id")
        index = ProjectedIndex(config, _to_matrix(shard), shard["id"].to_numpy())
        batches = (
            block.slice(offset, BATCH_QUERIES)
            for offset in range(0, len(block), BATCH_QUERIES)
        )
        return pa.concat_tables(_search_index(index, batch) for batch in batches)

    candidates_df = (
        group_by_tile(points_df, "shard", n_shards, "block", n_blocks)
        .cogroup(group_by_tile(queries_df, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_tile, "query_id long, vec_id long, distance double")
    )
    order_by = [col("distance"), col("vec_id")]
    top_k_df = top_n_per_group(candidates_df, "query_id", order_by, config.k, "rank")
    return top_k_df.select("query_id", "rank", "vec_id", "distance")


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.dropna().filter(
        is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _parts(rows: DataFrame, values_per_partition: int) -> int:
    total_values = rows.agg(F.sum(greatest(size("vector"), lit(_MIN_VALUES)))).first()[
        0
    ]
    return ceil((total_values or 1) / values_per_partition)


def _search_index(index: ProjectedIndex, queries: pa.Table) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    neighbours = index.nearest(_to_matrix(queries), query_ids)
    valid_indices = np.nonzero(np.isfinite(neighbours.distances))
    columns = [
        query_ids[valid_indices[0]],
        neighbours.ids[valid_indices],
        neighbours.distances[valid_indices],
    ]
    return pa.table(columns, ["query_id", "vec_id", "distance"])


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)
