"""Apply change data capture (CDC) feeds to tables. Each feed row is a full record or a delete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, lit, struct, when

from twinledger.functions.columns import any_of, is_true
from twinledger.model import CHANGE_ORDER, INTERNAL, SYSTEMS, System
from twinledger.operators.frames import union_by_name
from twinledger.operators.reconcile import (
    select_billing_side,
    select_internal_side,
    compare_pairs,
)
from twinledger.operators.skew import split_join
from twinledger.operators.staging import (
    INTERNAL_FIELDS,
    stage_internal,
    standardize_billing,
    standardize_internal,
)
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize


def get_latest_changes(feed_df: DataFrame, system: System) -> DataFrame:
    """Return the latest change for each non-null id, including deletes.

    Replayed events do not affect the result. Supports streaming DataFrames.
    """
    record = struct(*CHANGE_ORDER, "is_deleted", *system.columns[1:])
    return (
        feed_df.filter(col(system.id).isNotNull())
        .groupBy(system.id)
        .agg(F.max(record).alias("last"))
        .select(system.id, "last.*")
    )


def get_replacement_rows(
    batch_df: DataFrame, target_df: DataFrame, key: str, month: str
) -> DataFrame:
    """Return replacement rows for the keys affected by a late-arriving batch for ``month``.

    ``target_df`` holds the rows for that month and later months, each with its ``batch_month``.
    Changes that are already stored, or whose key is superseded in a later month, are ignored. The
    rest are unioned with the existing rows for their key. Null keys never match.
    """
    same_month_df = target_df.filter(col("batch_month") == month)
    superseded_keys_df = (
        target_df.filter(col("batch_month") > month).select(key).distinct()
    )
    unseen_df = batch_df.join(
        same_month_df.select("change_id"), "change_id", "left_anti"
    )
    inserts_df = materialize(
        split_join(unseen_df, superseded_keys_df, key, "left_anti")
    )
    existing_df = split_join(
        same_month_df, inserts_df.select(key).distinct(), key, "left_semi"
    )
    return union_by_name([inserts_df, existing_df]).select(*batch_df.columns)


def build_internal_baseline(export_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Stage the export as the initial target for :func:`get_internal_upserts`.

    The version columns are null, so any change supersedes a baseline row.
    """
    return stage_internal(
        export_df.filter(col("user_id").isNotNull()), vocabulary
    ).select(
        "user_id",
        *INTERNAL_FIELDS,
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("is_deleted"),
    )


def get_internal_upserts(
    target_df: DataFrame, batch_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return staged rows for users whose latest change in ``batch_df`` is newer than the target's.

    Deletes are retained as tombstones so that an older, late-arriving change cannot restore a user.
    """
    version = struct(*CHANGE_ORDER)
    versions_df = target_df.filter(col("change_id").isNotNull()).select(
        "user_id", version.alias("stored")
    )
    upserts_df = (
        get_latest_changes(batch_df, INTERNAL)
        .join(versions_df, "user_id", "left")
        .filter(_supersedes(version, col("stored")))
    )
    return standardize_internal(upserts_df, vocabulary).select(*target_df.columns)


def build_comparison_baseline(users_df: DataFrame) -> DataFrame:
    """Add null version columns to a per-user export comparison for :func:`update_comparison`."""
    null_version = lit(None).cast(
        "struct<changed_at: timestamp_ntz, change_id: bigint>"
    )
    return users_df.withColumns({_version(system): null_version for system in SYSTEMS})


def update_comparison(
    target_df: DataFrame,
    batches: Mapping[System, DataFrame],
    vocabulary: Vocabulary,
    with_untouched: bool = False,
) -> DataFrame:
    """Recompute the comparison for users changed by ``batches``.

    Set ``with_untouched`` to also return unchanged users. ``internal_version`` and
    ``billing_version`` track the last change applied to each side, so an older change never
    overwrites it. For the same reason, a user deleted on both sides keeps a tombstone row.
    """
    updates = {
        system: _build_incoming_side(batches[system], system, vocabulary)
        for system in SYSTEMS
    }
    side_columns = {
        system: df.drop("user_id").columns for system, df in updates.items()
    }
    incoming_df = (
        union_by_name(
            df.select("user_id", struct(*side_columns[system]).alias(system.name))
            for system, df in updates.items()
        )
        .groupBy("user_id")
        .agg(*(any_value(system.name, True).alias(system.name) for system in SYSTEMS))
    )
    users_df = incoming_df.join(
        target_df, "user_id", "full" if with_untouched else "left"
    )
    is_newer = {
        system: _supersedes(col(system.name)[_version(system)], col(_version(system)))
        for system in SYSTEMS
    }
    if not with_untouched:
        users_df = users_df.filter(any_of(is_newer.values()))
    merged_columns = [
        when(is_newer[system], col(system.name)[column])
        .otherwise(col(column))
        .alias(column)
        for system in SYSTEMS
        for column in side_columns[system]
    ]
    return compare_pairs(users_df.select("user_id", *merged_columns)).select(
        *target_df.columns
    )


def exists_in_either_system() -> Column:
    """Return whether the user in an :func:`update_comparison` row still exists in either system."""
    return col("in_internal") | col("in_billing")


def _version(system: System) -> str:
    return f"{system.name}_version"


def _supersedes(incoming_version: Column, stored_version: Column) -> Column:
    return incoming_version.isNotNull() & ~is_true(incoming_version <= stored_version)


def _build_incoming_side(
    batch_df: DataFrame, system: System, vocabulary: Vocabulary
) -> DataFrame:
    """Build one comparison side from each user's latest change. Deletes have null data fields."""
    latest_df = get_latest_changes(batch_df, system).withColumn(
        "is_duplicated", lit(False)
    )
    cdc_columns = (*CHANGE_ORDER, "is_deleted")
    if system == INTERNAL:
        side_df = select_internal_side(
            standardize_internal(latest_df, vocabulary), *cdc_columns
        )
    else:
        side_df = select_billing_side(
            standardize_billing(latest_df, vocabulary), *cdc_columns
        )
    data_fields = side_df.drop("user_id", *cdc_columns).columns
    return side_df.select(
        "user_id",
        *(when(~col("is_deleted"), col(field)).alias(field) for field in data_fields),
        struct(*CHANGE_ORDER).alias(_version(system)),
    )
