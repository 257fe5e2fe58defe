"""Cheap sketch-based estimates for profiling tables that are too large to reconcile often.

Unless stated otherwise, a table of ids here is a DataFrame whose only column is ``user_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from twinledger.functions.times import micros_between
from twinledger.model import System
from twinledger.operators.frames import union_by_name
from twinledger.operators.skew import fits_broadcast

# 2**16 registers give a standard error of 0.4%.
_HLL_PRECISION = 16
# Sketches of the scan tasks are merged in this many groups first, not all in one task.
_MERGE_GROUPS = 256
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LAG_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# With 6 bits per id and 3 ids per 64-bit word, the false positive rate is about 1 in 600.
_BITS_PER_ID = 6
_IDS_PER_WORD = 3
MAX_BROADCAST_WORDS = 2_000_000


def estimate_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each table pair's distinct ids, union and intersection without shuffling ids."""
    # Hash first so that empty-string ids are counted; the sketch would otherwise skip them.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION)
    partial_sketches = (
        _union_with_table_name(tables)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("table_name", "merge_group")
        .agg(sketch.alias("sketch"))
    )
    merged_sketches = partial_sketches.agg(
        *(
            hll_union_agg(when(col("table_name") == name, col("sketch"))).alias(name)
            for name in tables
        )
    )
    pairs = [
        struct(
            lit(table_a).alias("table_a"),
            lit(table_b).alias("table_b"),
            hll_sketch_estimate(table_a).alias("a_users"),
            hll_sketch_estimate(table_b).alias("b_users"),
            hll_sketch_estimate(hll_union(table_a, table_b, True)).alias("union_users"),
        )
        for table_a, table_b in combinations(sorted(tables), 2)
    ]
    intersection_size = col("a_users") + col("b_users") - col("union_users")
    return merged_sketches.select(inline(array(*pairs))).withColumn(
        "shared_users", least(greatest(intersection_size, lit(0)), "a_users", "b_users")
    )


def estimate_lag_quantiles(feeds: Mapping[System, DataFrame]) -> DataFrame:
    """Count distinct changes and estimate their lag quantiles per feed and change date."""
    changes = union_by_name(
        feed.select(
            lit(system.name).alias("source"),
            "change_id",
            col("changed_at").cast("date").alias("change_date"),
            micros_between(col("changed_at"), col("received_at")).alias("lag_us"),
        ).distinct()
        for system, feed in feeds.items()
    )
    quantiles = percentile_approx(
        "lag_us", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return changes.groupBy("source", "change_date").agg(
        count("*").alias("changes"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )


def find_heavy_hitters(
    tables: Mapping[str, DataFrame], min_support: float = 0.005
) -> DataFrame:
    """Return the ids that account for at least ``min_support`` of their table's non-null ids.

    A fixed-size frequent-items summary finds all such ids along with some false positives. A
    second pass counts only those candidates, so neither pass shuffles the ids.
    """
    reports = []
    for name, ids in tables.items():
        non_null_ids = ids.dropna()
        # The summary never holds more than 2 / min_support ids.
        summary = non_null_ids.freqItems(["user_id"], min_support / 2).toDF(
            "candidates"
        )
        candidates = broadcast(summary.select(explode("candidates").alias("candidate")))
        counts = (
            non_null_ids.join(candidates, col("user_id") == col("candidate"), "left")
            .groupBy(lit(name).alias("table_name"), col("candidate").alias("user_id"))
            .agg(count("*").alias("estimated_rows"))
        )
        reports.append(counts)
    table_rows = F.sum("estimated_rows").over(Window.partitionBy("table_name"))
    return (
        union_by_name(reports)
        .withColumn("table_rows", table_rows)
        .filter(col("user_id").isNotNull())
        .filter(col("estimated_rows") / col("table_rows") >= min_support)
    )


def compute_bloom_filter_size(ids: DataFrame) -> int:
    """Return the number of 64-bit words that :func:`build_bloom_filter` needs for these ids."""
    distinct_count = ids.agg(approx_count_distinct("user_id")).first()[0]
    return max(ceil(distinct_count / _IDS_PER_WORD), 1)


def build_bloom_filter(ids: DataFrame, words: int) -> DataFrame:
    """Build a Bloom filter of ids as a table of 64-bit words, so it need not fit on one machine."""
    return (
        _compute_bloom_positions(ids, words)
        .groupBy("word")
        .agg(bit_or("wanted").alias("bits"))
    )


def find_absent_ids(
    ids: DataFrame,
    bloom: DataFrame,
    words: int,
    max_broadcast: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return the distinct ids that are definitely not in the Bloom filter.

    ``bloom`` must come from :func:`build_bloom_filter` with the same ``words``.
    """
    if words <= max_broadcast:
        bloom = broadcast(bloom)
    else:
        # Deduplicate before the shuffle by word so that a hot id does not skew one partition.
        ids = ids.distinct()
    matched_bits = coalesce("bits", lit(0)).bitwiseAND(col("wanted"))
    probed_df = _compute_bloom_positions(ids, words).join(bloom, "word", "left")
    return probed_df.filter(matched_bits != col("wanted")).select("user_id").distinct()


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that filters rows to these keys, with few false positives.

    The keys are broadcast if they fit. Otherwise, a Bloom filter of bounded size is used instead.
    """
    if fits_broadcast(keys):
        broadcast_keys = broadcast(keys)
        return lambda df: df.join(broadcast_keys, keys.columns, "left_semi").select(
            *df.columns
        )
    key_hash = xxhash64(*keys.columns)
    ids = keys.select(key_hash.alias("user_id"))
    words = min(keys.count() // _IDS_PER_WORD + 1, MAX_BROADCAST_WORDS)
    bloom = broadcast(build_bloom_filter(ids, words).toDF("_word", "_bits"))
    word_index, mask = _bloom_position(key_hash, words)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return lambda df: df.join(bloom, might_contain, "left_semi")


def _bloom_position(key: Column, words: int) -> tuple[Column, Column]:
    mask = lit(0).cast("bigint")
    key_hash = xxhash64(lit("bits"), key)
    for index in range(_BITS_PER_ID):
        bit = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))
    return pmod(xxhash64(key), words), mask


def _compute_bloom_positions(ids: DataFrame, words: int) -> DataFrame:
    word_index, mask = _bloom_position(col("user_id"), words)
    return ids.dropna().select(
        "user_id", word_index.alias("word"), mask.alias("wanted")
    )


def _union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        ids.dropna().withColumn("table_name", lit(name)) for name, ids in tables.items()
    )
