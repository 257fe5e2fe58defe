"""Flag and classify duplicate ids, and list the rows dropped by deduplication in staging."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from twinledger.functions.columns import first_matching_label
from twinledger.model import INTERNAL, STATE_COLUMNS, System
from twinledger.operators.frames import union_by_name
from twinledger.operators.ordered import SplitWindow, max_before, sum_before
from twinledger.operators.skew import get_shuffle_partitions
from twinledger.operators.staging import precedence, precedence_fields

_MIN_CHUNK = 100


def flag_duplicates(exports: Mapping[System, DataFrame]) -> DataFrame:
    """Count rows per source and id. A null id can be ``Duplicate`` but never ``is_duplicated``."""
    counts = union_by_name(
        df.groupBy(
            lit(system.name).alias("source"), col(system.id).alias("user_id")
        ).agg(count("*").alias("row_count"))
        for system, df in exports.items()
    )
    has_duplicates = col("row_count") > 1
    return counts.withColumns(
        {
            "duplicate_record": when(has_duplicates, "Duplicate").otherwise("Unique"),
            "is_duplicated": has_duplicates & col("user_id").isNotNull(),
        }
    )


def classify_duplicates(exports: Mapping[System, DataFrame]) -> DataFrame:
    """Classify each duplicate id as an exact repeat, same-timestamp conflict or version history."""
    variant_counts = union_by_name(
        _count_row_variants(df, system) for system, df in exports.items()
    )
    kind = first_matching_label(
        {
            "exact_repeat": col("distinct_rows") == 1,
            "conflict": col("distinct_rows") > col("version_count"),
        },
        "history",
    )
    return variant_counts.filter(col("row_count") > 1).withColumn("kind", kind)


def get_superseded_rows(raw: DataFrame) -> DataFrame:
    """Return the raw internal rows dropped by deduplication, ranked from 2 (rank 1 is retained).

    Identical rows are collapsed into one row with a count for ranking, then exploded at the end.
    """
    sort_keys = {name: expr(field) for name, field in precedence_fields().items()}
    versions = (
        raw.groupBy(*INTERNAL.columns)
        .agg(count("*").alias("copies"))
        .withColumns({**sort_keys, "version": precedence()})
    )
    window = SplitWindow(
        raw.withColumns(sort_keys), ["user_id"], list(sort_keys), descending=True
    )
    ranked = window.scan(
        versions, ahead=sum_before("copies"), best=max_before("version")
    )
    retained_version = coalesce("best", "version")
    superseded = ranked.select(
        *INTERNAL.columns,
        (col("version") == retained_version).alias("same_as_kept"),
        (~col("status").eqNullSafe(retained_version["status"])).alias("status_differs"),
        greatest(col("ahead") + 1, lit(2)).alias("first_rank"),
        (col("ahead") + col("copies")).alias("last_rank"),
    ).filter(col("last_rank") >= 2)

    # One row can represent billions of duplicates, so distribute its ranks across tasks in chunks.
    chunk_size = ceil(sqrt(col("last_rank") - col("first_rank"))) + _MIN_CHUNK
    chunk_starts = sequence("first_rank", "last_rank", chunk_size)
    chunk_end = least(col("chunk") + chunk_size - 1, "last_rank")
    chunks = superseded.withColumn("chunk", explode(chunk_starts))
    return chunks.repartition(get_shuffle_partitions(raw), "user_id", "chunk").select(
        "user_id",
        explode(sequence("chunk", chunk_end)).alias("version_rank"),
        *STATE_COLUMNS,
        "last_updated",
        "same_as_kept",
        "status_differs",
    )


def _count_row_variants(df: DataFrame, system: System) -> DataFrame:
    timestamp_column = system.event if system == INTERNAL else system.start
    return (
        df.filter(col(system.id).isNotNull())
        .groupBy(*system.columns)
        .count()
        .groupBy(system.id, timestamp_column)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        .groupBy(lit(system.name).alias("source"), col(system.id).alias("user_id"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("version_count"),
        )
    )
