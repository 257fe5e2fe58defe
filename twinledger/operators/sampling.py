"""Deterministic sampling of subscribers by id hash, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, pmod, xxhash64

from twinledger.operators.skew import top_n_per_group
from twinledger.sources.scratch import materialize

_HASH_RANGE = 2**53


def sample_subscribers(
    df: DataFrame, id_column: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows for a fraction of the ids. A seed selects the same ids in every table."""
    return df.filter(_sampling_hash(id_column, seed) < int(fraction * _HASH_RANGE))


def stratified_sample(classified_df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` users per classification, weighted to represent the whole class."""
    order_by = [_sampling_hash("user_id", seed), col("user_id")]
    users = materialize(classified_df.select("user_id", "classification"))
    sampled_df = top_n_per_group(users, "classification", order_by, size, "draw")
    class_sizes = users.groupBy("classification").agg(count("*").alias("class_size"))
    weight = col("class_size") / least("class_size", lit(size))
    return sampled_df.join(class_sizes, "classification").select(
        "user_id", "classification", "class_size", weight.alias("weight")
    )


def _sampling_hash(id_column: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), id_column), _HASH_RANGE)
