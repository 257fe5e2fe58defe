"""Exact Jaccard self-join on word shingles, using the pigeonhole principle on parity sketches.

1. Exact duplicates are removed before the shuffle.
2. Each text's sketch is split into blocks (:mod:`twinledger.llm.parity`). Similar texts in a size
   band match on one of their rarest blocks, so boilerplate does not generate candidates.
3. Each text is verified against its *hub*, the most central text it shares a block with. If they
   are similar, the hub becomes its *anchor*. This resolves a near-duplicate group in linear time.
4. Texts that share a block but have different anchors are compared in tiles of bounded size. The
   Hamming distance between their sketches prunes most pairs, and the rest are verified.

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
shingle size has one shingle. A null or blank text has no shingles and matches nothing, not even its
exact duplicates. Shingles are compared by 64-bit hashes. Every row is a separate document, even if
its id is null or duplicated. Other columns do not affect matching, and empty input returns no rows.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from twinledger.llm import parity
from twinledger.llm.batches import BATCH_BYTES, apply_in_batches, sanitize_text
from twinledger.llm.columns import quoted
from twinledger.llm.parity import SimilarityRule
from twinledger.operators.graph import connected_components
from twinledger.operators.skew import broadcast_if_small, split_join
from twinledger.sources.scratch import materialize, materialize_and_clean_up

DEFAULT_RULE = SimilarityRule()
# Each tile compares two chunks of about this many shingles; small sets count as _MIN_SET_WEIGHT.
CHUNK_SHINGLES = 1 << 20
_MIN_SET_WEIGHT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``original_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``original_id`` is the
    smallest id with identical text.
    """

    def build_fingerprint_groups() -> DataFrame:
        texts = _deduplicate_texts(
            docs.select(id_col, text_col), rule, id_col, text_col
        )
        return texts.join(
            _find_group_representatives(texts, rule), "text_id", "left"
        ).select(
            "fingerprint",
            col("size").alias("n_shingles"),
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            col("doc_id").alias("original_id"),
        )

    groups = materialize_and_clean_up(docs.sparkSession, build_fingerprint_groups)
    fingerprints = materialize(
        docs.select(col(id_col).alias("doc_id"), _fingerprint(text_col))
    )
    group_id_cols = [
        when(col("n_shingles") > 0, col(name)).otherwise(col("doc_id")).alias(name)
        for name in ("component_id", "original_id")
    ]
    return split_join(fingerprints, groups, "fingerprint", "inner").select(
        "doc_id", "n_shingles", *group_id_cols
    )


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return all similar pairs of distinct texts: ``left_id``, ``right_id``, ``n_shared``, ``n_union``.

    Exact duplicates are represented by their smallest id. The number of pairs is quadratic in the
    size of a near-duplicate group; :func:`find_near_duplicate_groups` avoids enumerating them.
    """

    def build_pairs() -> DataFrame:
        texts = _deduplicate_texts(
            docs.select(id_col, text_col), rule, id_col, text_col
        )
        members, shingle_sets = _generate_candidates(texts, rule)
        anchors = shingle_sets.select(
            "text_id", "size", "hub", col("text_id").alias("anchor")
        )
        links = _find_anchor_links(
            members, shingle_sets, anchors, rule, every_link=True
        )
        endpoints = {"left": least("left", "right"), "right": greatest("left", "right")}
        links = materialize(links.withColumns(endpoints).distinct())
        for side in endpoints:
            id_lookup = texts.select(
                col("text_id").alias(side), col("doc_id").alias(f"{side}_id")
            )
            links = links.join(id_lookup, side)
        pair = sort_array(array("left_id", "right_id"))
        return links.select(
            pair[0].alias("left_id"), pair[1].alias("right_id"), "n_shared", "n_union"
        )

    return materialize_and_clean_up(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = DEFAULT_RULE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each near-duplicate group. Null ids sort last."""

    def deduplicate() -> DataFrame:
        has_words = sanitize_text(text_col).rlike(r"[^\x20\x09-\x0D]")
        texts = _deduplicate_texts(docs.filter(has_words), rule, id_col, text_col)
        representatives = _find_group_representatives(texts, rule)
        duplicate_ids = materialize(
            representatives.filter("text_id != first.text_id").select("text_id")
        )
        columns = [
            col("text" if name == text_col else f"rest.{quoted(name)}").alias(name)
            for name in docs.columns
        ]
        deduplicated = texts.join(
            broadcast_if_small(duplicate_ids), "text_id", "left_anti"
        ).select(*columns)
        return deduplicated.union(docs.filter(~has_words))

    return materialize_and_clean_up(docs.sparkSession, deduplicate)


def _fingerprint(text_col: str) -> Column:
    return sha2(sanitize_text(text_col), 256).alias("fingerprint")


def _deduplicate_texts(
    docs: DataFrame, rule: SimilarityRule, id_col: str, text_col: str
) -> DataFrame:
    """Keep the row with the smallest id per text, adding a ``text_id`` and its shingle set ``size``."""
    fingerprinted = docs.select(
        _fingerprint(text_col),
        col(id_col).alias("doc_id"),
        col(text_col).alias("text"),
        struct(*(quoted(name) for name in docs.columns if name != text_col)).alias(
            "rest"
        ),
    )
    dedup_window = Window.partitionBy("fingerprint").orderBy(asc_nulls_last("doc_id"))
    deduplicated = (
        fingerprinted.withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .drop("place")
    )
    n_shingles = apply_in_batches(
        rule.sizes, sanitize_text("text"), "long", BATCH_BYTES // 2
    )
    return materialize(
        deduplicated.withColumns(
            {"text_id": monotonically_increasing_id(), "size": n_shingles}
        )
    )


def _select_rarest_blocks(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Select each text's required blocks, rarest first, keeping those shared with another text."""
    signatures = texts.select(
        "text_id", sanitize_text("text").alias("text")
    ).mapInArrow(partial(parity.signatures, rule), parity.SIGNATURE_SCHEMA)
    signature_count = count("*").over(Window.partitionBy("signature", "salt"))
    counted = signatures.withColumn("holders", signature_count)
    shared_blocks = materialize(
        counted.filter("holders > 1 OR salt != 0").drop("holders", "salt")
    )
    frequencies = shared_blocks.groupBy("signature").agg(count("*").alias("frequency"))
    sketch_window = Window.partitionBy("text_id", "band").orderBy(
        desc("frequency"), "signature"
    )
    unbounded_window = sketch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = split_join(shared_blocks, frequencies, "signature", "inner").select(
        "signature",
        "text_id",
        F.sum("frequency").over(unbounded_window).alias("centrality"),
        (row_number().over(sketch_window) > col("spare")).alias("needed"),
    )
    return ranked.filter("needed").drop("needed")


def _generate_candidates(
    texts: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return block memberships, and the shingles and ``hub`` of each text that shares a block."""
    members = materialize_and_clean_up(
        texts.sparkSession, partial(_select_rarest_blocks, texts, rule)
    )
    leaders = members.groupBy("signature").agg(
        F.max(struct("centrality", "text_id")).alias("leader"),
        count("*").alias("holders"),
    )
    members_with_leader = split_join(
        members, leaders.filter("holders > 1"), "signature", "inner"
    )
    hubs = materialize(
        members_with_leader.groupBy("text_id").agg(
            F.max("leader")["text_id"].alias("hub")
        )
    )
    shingles = apply_in_batches(
        rule.shingles, sanitize_text("text"), "array<long>", BATCH_BYTES // 2
    )
    candidates = texts.join(broadcast_if_small(hubs), "text_id")
    shingle_sets = candidates.select(
        "text_id", "size", "hub", shingles.alias("shingles")
    )
    return members, materialize(shingle_sets)


def _assign_anchors(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    hubs = shingle_sets.select(
        col("text_id").alias("hub"), col("shingles").alias("hub_shingles")
    )
    hub_pairs = split_join(shingle_sets, hubs, "hub", "inner").withColumn(
        "n_shared", size(array_intersect("shingles", "hub_shingles")).cast("long")
    )
    n_union = col("size") + size("hub_shingles") - col("n_shared")
    anchor = when(rule.holds(col("n_shared"), n_union), col("hub"))
    return hub_pairs.select(
        "text_id", "size", "hub", coalesce(anchor, "text_id").alias("anchor")
    )


def _find_unresolved_members(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the members of blocks with multiple anchors, deduplicated per ``area``.

    An area groups the blocks whose most central members have the same hub. A long text shares
    hundreds of blocks with its near duplicates, so this shuffles it once instead of once per block.
    """
    blocks = (
        members.join(anchors, "text_id")
        .groupBy("signature")
        .agg(
            max_by("hub", struct("centrality", "text_id")).alias("area"),
            (F.min("anchor") != F.max("anchor")).alias("unsettled"),
        )
    )
    areas = materialize(blocks.filter("unsettled").drop("unsettled"))
    area_members = split_join(members, areas, "signature", "inner").select(
        "area", "text_id"
    )
    return area_members.distinct().join(anchors.drop("hub"), "text_id")


def _find_anchor_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    anchors: DataFrame,
    rule: SimilarityRule,
    every_link: bool,
) -> DataFrame:
    """Find links between anchors, skipping pairs within each area's largest anchor group (``core``)."""
    unresolved = materialize(_find_unresolved_members(members, anchors))
    weight = F.sum(greatest("size", lit(_MIN_SET_WEIGHT))).alias("weight")
    layouts = (
        unresolved.groupBy("area", "anchor")
        .agg(weight)
        .groupBy("area")
        .agg(
            F.max(struct("weight", "anchor"))["anchor"].alias("core"),
            ceil(F.max("weight") / CHUNK_SHINGLES).alias("core_chunks"),
            ceil((F.sum("weight") - F.max("weight")) / CHUNK_SHINGLES).alias(
                "rim_chunks"
            ),
        )
    )
    in_core = col("anchor") == col("core")
    id_hash = xxhash64("text_id")
    non_core_chunks = col("rim_chunks")
    core_chunks = col("core_chunks")
    chunked = split_join(unresolved, layouts, "area", "inner").select(
        "area",
        "text_id",
        "anchor",
        when(in_core, non_core_chunks + pmod(id_hash, core_chunks))
        .otherwise(pmod(id_hash, non_core_chunks))
        .alias("chunk"),
        when(in_core, non_core_chunks)
        .otherwise(non_core_chunks + core_chunks)
        .alias("partners"),
    )
    tiles = (
        chunked.join(shingle_sets.select("text_id", "shingles"), "text_id")
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return parity.find_tile_links(rule, every_link, tile)

    return tiles.groupBy("area", "low", "high").applyInArrow(
        find_links, parity.LINK_SCHEMA
    )


def _find_group_representatives(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Map each candidate ``text_id`` to the ids of its group's representative, in column ``first``."""
    members, shingle_sets = _generate_candidates(texts, rule)
    anchors = materialize(_assign_anchors(shingle_sets, rule))
    anchor_ids = anchors.select(col("anchor").alias("text_id")).distinct()
    chained_anchors = (
        anchors.filter("text_id != anchor")
        .join(anchor_ids, "text_id")
        .select("text_id", "anchor")
    )
    links = _find_anchor_links(
        members, shingle_sets, anchors, rule, every_link=False
    ).select("left", "right")
    components = connected_components(links.union(chained_anchors)).toDF(
        "anchor", "component"
    )
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", "fingerprint", "text_id"
    )
    grouped = materialize(
        split_join(anchors, components, "anchor", "left")
        .join(texts.select("text_id", sort_key.alias("ids")), "text_id")
        .select("text_id", "ids", coalesce("component", "anchor").alias("group"))
    )
    representatives = grouped.groupBy("group").agg(F.min("ids").alias("first"))
    return split_join(grouped, representatives, "group", "inner").select(
        "text_id", "first"
    )
