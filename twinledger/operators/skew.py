"""Joins and top-k selections that keep partitions balanced under data skew.

Shared ids such as a guest checkout put a large share of all rows under one key. Adaptive execution
cannot split such a hot key in a full outer join or next to an aggregate, so it is handled here.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
SAMPLE_FRACTION = 0.01
# A key with fewer rows than this cannot overload a task, whatever its share of the table.
MIN_HOT_ROWS = 1_000
_BYTES_PER_FIELD = 32
_SHARDS_PER_TASK = 32


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def hot_keys(rows: DataFrame, key: str) -> list:
    """Sample for the most frequent keys, including null, up to one per shuffle partition.

    Any other key has at most about as many rows as an average partition. The estimate only
    affects partitioning, never query results.
    """
    sampled_df = rows.select(key).sample(SAMPLE_FRACTION, seed=0)
    return hot_keys_from_counts(sampled_df.groupBy(key).count(), SAMPLE_FRACTION)


def hot_keys_from_counts(counts: DataFrame, fraction: float = 1.0) -> list:
    """Return :func:`hot_keys` from a table of keys and their ``count`` in a fraction of rows."""
    top_keys = counts.filter(col("count") >= MIN_HOT_ROWS * fraction).orderBy(
        desc("count")
    )
    return [key for key, _ in top_keys.take(get_shuffle_partitions(counts))]


def split_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Run ``rows.join(lookup_df, key, how)`` without shuffling the hot and null keys of ``rows``.

    ``lookup_df`` must have one row per key. Its rows for the hot keys, at most one per shuffle
    partition, are broadcast; all other keys use a regular join.
    ``skewed_keys`` defaults to :func:`hot_keys`; for a full join, they must occur in ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti", "full"):
        raise ValueError(f"cannot split a {how} join")
    skewed_keys = hot_keys(rows, key) if skewed_keys is None else skewed_keys
    if not skewed_keys:
        return rows.join(lookup_df, key, how)
    is_null = col(key).isNull()
    is_hot = ~is_null & col(key).isin(
        [value for value in skewed_keys if value is not None]
    )
    shuffle_joined_df = rows.filter(~is_hot & ~is_null).join(
        lookup_df.filter(~is_hot), key, how
    )
    broadcast_joined_df = rows.filter(is_hot | is_null).join(
        broadcast(lookup_df.filter(is_hot)), key, "left" if how == "full" else how
    )
    return shuffle_joined_df.unionByName(broadcast_joined_df)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Run a salted left or full join. Unlike :func:`split_join`, it scans each side only once.

    Use it when the inputs are expensive to read. Rows with a hot key are salted by input
    partition, and the matching ``lookup_df`` row is replicated for each salt. The number of salts
    is capped at the number of shuffle partitions.
    """
    if how not in ("left", "full"):
        raise ValueError(f"cannot salt a {how} join")
    skewed_keys = hot_keys(rows, key) if skewed_keys is None else skewed_keys
    if not skewed_keys:
        return rows.join(lookup_df, key, how)
    num_salts = get_shuffle_partitions(rows)
    is_null = col(key).isNull()
    is_hot = ~is_null & col(key).isin(
        [value for value in skewed_keys if value is not None]
    )
    salt = when(is_hot | is_null, spark_partition_id() % num_salts).otherwise(0)
    salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined_df = rows.withColumns({"_salt": salt, "_is_row": lit(True)}).join(
        lookup_df.withColumn("_salt", salts), [key, "_salt"], how
    )
    return joined_df.filter(col("_is_row") | ~is_hot).drop("_salt", "_is_row")


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a cheap-to-scan DataFrame of primitive columns is small enough to broadcast."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_columns)) + _BYTES_PER_FIELD * len(
        rows.columns
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` allows it; otherwise return ``rows`` as is."""
    return broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def top_n_per_group(
    rows: DataFrame,
    group_column: str,
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the per-group limit within each task before the shuffle (``WindowGroupLimit``).
    It does so only for small limits, so larger ones are applied in rounds, over progressively
    fewer shards of each group.
    """

    def rank_and_limit(df: DataFrame, *partition_by: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_hash = xxhash64(*rows.columns)
        num_shards = get_shuffle_partitions(rows)
        while num_shards > 1:
            rows = rank_and_limit(rows, group_column, pmod(row_hash, num_shards))
            num_shards = ceil(num_shards / _SHARDS_PER_TASK)
    return rank_and_limit(rows, group_column)
