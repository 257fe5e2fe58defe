"""Record linkage for orphans: ids that exist in only one system, often because of a typo."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    left,
    length,
    levenshtein,
    lit,
    right,
    sequence,
    split,
    substr,
    when,
    xxhash64,
)

from twinledger.functions.text import canonical_id
from twinledger.functions.times import micros_between, seconds, time_bucket
from twinledger.model import BILLING, INTERNAL, TOLERANCE_SECONDS
from twinledger.operators.frames import union_by_name
from twinledger.operators.graph import connected_components, greedy_matching
from twinledger.operators.reconcile import is_missing
from twinledger.operators.skew import split_join
from twinledger.sources.scratch import materialize

# Maximum number of segments an id is split into per pass. Each segment is masked in turn.
_MASK_SEGMENTS = 64
_TOLERANCES_PER_BUCKET = 6


def link_by_canonical_id(orphans_df: DataFrame) -> DataFrame:
    """Link each billing orphan to the internal orphan with the same canonical id, if unique.

    ``orphans_df`` has one row per ``user_id``, with ``in_internal`` indicating its source system.
    """
    canonical_df = materialize(
        orphans_df.select(
            "user_id", "in_internal", canonical_id(col("user_id")).alias("canonical_id")
        )
    ).filter(col("canonical_id") != "")
    unique_internal_df = (
        canonical_df.filter("in_internal")
        .groupBy("canonical_id")
        .agg(F.min("user_id").alias("user_id"), count("*").alias("claims"))
        .filter(col("claims") == 1)
    )
    billing_df = canonical_df.filter(~col("in_internal")).withColumnRenamed(
        "user_id", "customer_id"
    )
    links_df = split_join(billing_df, unique_internal_df, "canonical_id", "inner")
    return links_df.select("customer_id", "user_id", "canonical_id")


def remap_billing_ids(billing_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Replace each linked ``customer_id`` in the raw billing rows with its ``user_id``."""
    linked_df = split_join(
        billing_df, links_df.select("customer_id", "user_id"), "customer_id", "left"
    )
    return linked_df.withColumn("customer_id", coalesce("user_id", "customer_id")).drop(
        "user_id"
    )


def find_match_candidates(
    users_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find cross-system orphan pairs with equal plans, times within tolerance and ids one edit apart.

    Two ids have edit distance 1 only if they are equal once the edited position is masked. The
    masked ids therefore serve as blocking keys: similar ids that sign up at the same time are
    compared only with their near matches, and no valid pair is missed.
    """
    orphans_df = materialize(
        users_df.filter(is_missing()).select(
            "user_id",
            "in_internal",
            "plan",
            coalesce("activation_timestamp", "payment_timestamp").alias("at"),
        )
    ).dropna()
    event_time = col("at")
    tolerance = seconds(tolerance_seconds)
    # The tolerance interval around an activation spans at most two time buckets, and usually one.
    width = _TOLERANCES_PER_BUCKET * tolerance_seconds
    buckets = sequence(
        time_bucket(event_time - tolerance, width),
        time_bucket(event_time + tolerance, width),
    )
    internal_df, billing_df = _build_masked_sides(
        orphans_df.filter(col("in_internal")).withColumn("cell", explode(buckets)),
        orphans_df.filter(~col("in_internal")).withColumn(
            "cell", time_bucket(event_time, width)
        ),
        longest_id=orphans_df.agg(F.max(length("user_id"))).first()[0] or 0,
    )
    payments_df = billing_df.select(
        "mask", *_alias_columns(user_id="customer_id", plan="billed", at="paid")
    )
    return (
        internal_df.join(payments_df, "mask")
        .filter(col("plan") == col("billed"))
        .filter(F.abs(event_time - col("paid")) <= tolerance)
        .filter(levenshtein("user_id", "customer_id", 1) == 1)
        .withColumn("gap_us", F.abs(micros_between(col("paid"), event_time)))
        .select("user_id", "customer_id", "plan", "gap_us")
        .distinct()
    )


def resolve_matches(candidates_df: DataFrame) -> DataFrame:
    """Greedily select one-to-one matches, starting with the smallest time difference."""
    edges_df = candidates_df.select("gap_us", "user_id", "customer_id").toDF(
        "cost", "left", "right"
    )
    matches_df = greedy_matching(edges_df)
    return matches_df.select(
        *_alias_columns(left="user_id", right="customer_id", cost="gap_us")
    )


def cluster_candidates(candidates_df: DataFrame) -> DataFrame:
    """Cluster candidate ids into connected components, each labelled by its minimum internal id."""

    def build_node_id(source: str, column: str) -> Column:
        return concat(lit(f"{source}:"), column)

    edges_df = candidates_df.select(
        build_node_id(INTERNAL.name, "user_id"),
        build_node_id(BILLING.name, "customer_id"),
    )
    node_parts = split("node", ":", 2)
    members_df = materialize(
        connected_components(edges_df).select(
            node_parts[0].alias("source"), node_parts[1].alias("member_id"), "component"
        )
    )
    is_internal = col("source") == INTERNAL.name
    clusters_df = members_df.groupBy("component").agg(
        F.min(when(is_internal, col("member_id"))).alias("cluster_id"),
        count_if(is_internal).alias("internal_members"),
        count_if(~is_internal).alias("billing_members"),
    )
    return split_join(members_df, clusters_df, "component", "inner").drop("component")


def _build_masked_sides(
    internal_df: DataFrame, billing_df: DataFrame, longest_id: int
) -> list[DataFrame]:
    """Add a ``mask`` blocking key to both sides for each position where matching ids may differ.

    Long ids are masked one segment at a time. Only segments whose mask also occurs on the other
    side are subdivided, down to single characters.
    """
    id_length = length("user_id")
    # Cover matches of the same length or one longer; a shorter match generates this width itself.
    widths = explode(sequence(greatest(id_length, lit(1)), id_length + 1))
    initial_columns = {
        "stretch": col("user_id"),
        "mask": xxhash64("plan", "cell", "width"),
    }
    side_dfs = [
        df.withColumn("width", widths).withColumns(initial_columns)
        for df in (internal_df, billing_df)
    ]
    masked_dfs = [
        _mask_segments(df.filter(col("width") <= _MASK_SEGMENTS)) for df in side_dfs
    ]
    if longest_id >= _MASK_SEGMENTS:
        long_id_dfs = [
            _mask_segments(df.filter(col("width") > _MASK_SEGMENTS)) for df in side_dfs
        ]
        max_width = longest_id + 1
        while (max_width := ceil(max_width / _MASK_SEGMENTS)) > 1:
            key_dfs = [df.select("mask").distinct() for df in long_id_dfs]
            shared_keys_df = materialize(
                key_dfs[0].join(key_dfs[1].hint("merge"), "mask")
            )
            long_id_dfs = [
                _mask_segments(split_join(df, shared_keys_df, "mask", "left_semi"))
                for df in long_id_dfs
            ]
        masked_dfs = [
            union_by_name(dfs) for dfs in zip(masked_dfs, long_id_dfs, strict=True)
        ]
    # Force a sort-merge join: Spark ignores explode in size estimates and would broadcast too much.
    return [df.hint("merge") for df in masked_dfs]


def _mask_segments(df: DataFrame) -> DataFrame:
    """Split each masked id substring (``stretch``) into segments and mask one segment per row.

    ``width`` is the length of the substring in the longer id of a pair.
    """
    width, start = col("width"), col("start")
    step = F.ceil(width / _MASK_SEGMENTS).cast("int")
    suffix_length = greatest(width - start - step, lit(0))
    segments_df = df.withColumn("start", explode(sequence(lit(0), width - 1, step)))
    return segments_df.withColumns(
        {
            "mask": xxhash64(
                "mask", start, left("stretch", start), right("stretch", suffix_length)
            ),
            "stretch": substr(
                "stretch", start + 1, length("stretch") - start - suffix_length
            ),
            "width": width - start - suffix_length,
        }
    )


def _alias_columns(**aliases: str) -> list[Column]:
    return [col(old).alias(new) for old, new in aliases.items()]
