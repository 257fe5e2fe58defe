"""Incremental table updates from the change feeds, batched by month of arrival.

Each batch is committed with a checkpoint of the feed files seen so far and their pending months, so
a rerun resumes where it stopped and reads only new files. Every batch is compared with the stored
state, so replays are idempotent and a late-arriving row for an earlier month never overrides a
later month.
Only the first run reads the exports; to start from newer ones, use a new ``warehouse_dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from twinledger.functions.times import timestamp_literal, month_label
from twinledger.model import BILLING, INTERNAL, SYSTEMS, System
from twinledger.operators import changes
from twinledger.operators.frames import union_by_name
from twinledger.operators.reconcile import to_reconciled_table
from twinledger.operators.staging import INTERNAL_FIELDS
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Database, Transaction, Warehouse
from twinledger.sources.keyed import KeyedTable
from twinledger.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

REFRESHED_BILLING = "refreshed_billing_subscriptions"
INTERNAL_RECORDS = "internal_records"
CURRENT_INTERNAL = "current_internal_subscriptions"
CURRENT_RECONCILIATION = "current_reconciliation"
FEED_FILES = "feed_files"
_CHANGE_COLUMNS = ("change_id", "batch_month", "is_deleted")
_DELIVERY = "delivery"
_LATEST_MONTH = "latest_month"

Batch = Mapping[System, DataFrame]


def upsert_delete_insert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert into a copy of the raw billing table, replacing all rows of each affected customer."""
    inputs = Inputs(spark, data_dir)
    database = _get_job_database(spark, warehouse_dir, REFRESHED_BILLING)
    target = KeyedTable(
        database, REFRESHED_BILLING, [BILLING.id], unique=False, remembers_removals=True
    )
    if not target.exists():
        baseline_df = inputs.billing.select(
            *BILLING.columns,
            lit(None).cast("bigint").alias("change_id"),
            lit(None).cast("string").alias("batch_month"),
            lit(False).alias("is_deleted"),
        )
        with database.transaction() as transaction:
            target.upsert(transaction, baseline_df)

    def apply_batch(transaction: Transaction, month: str, batch: Batch) -> None:
        batch_df = batch[BILLING].withColumn("batch_month", lit(month))
        updates_df = batch_df.select(*BILLING.columns, *_CHANGE_COLUMNS).distinct()
        if month <= transaction.progress.get(_LATEST_MONTH, ""):
            is_recent = col("batch_month") >= month
            has_id = col(BILLING.id).isNotNull()
            affected_ids_df = _get_affected_users(batch).toDF(BILLING.id)
            matched_df = target.read_for(
                affected_ids_df, is_recent & has_id, with_removed=True
            )
            recent_df = materialize(
                matched_df.union(target.read(is_recent & ~has_id, with_removed=True))
            )
            updates_df = changes.get_replacement_rows(
                updates_df, recent_df, BILLING.id, month
            )
        target.upsert(transaction, updates_df, remove_where=col("is_deleted"))

    apply_monthly_batches(database, inputs, [BILLING], apply_batch)
    return target.read().drop("is_deleted")


def append_new_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append non-delete changes to a copy of the internal export, evolving its schema.

    Existing data files are not rewritten, and changes already in the table are skipped.
    """
    inputs = Inputs(spark, data_dir)
    database = _get_job_database(spark, warehouse_dir, INTERNAL_RECORDS)
    if not database.has(INTERNAL_RECORDS):
        database.replace(INTERNAL_RECORDS, inputs.internal.select(*INTERNAL.columns))
    existing_df = database.read(INTERNAL_RECORDS)
    changes_df = (
        inputs.table(INTERNAL.feed)
        .filter(~col("is_deleted"))
        .select(*INTERNAL.columns, "change_id", "channel", "note")
        .distinct()
    )
    if "change_id" in existing_df.columns:
        changes_df = changes_df.join(
            existing_df.select("change_id").dropna(), "change_id", "left_anti"
        )
    with database.transaction() as transaction:
        transaction.append(INTERNAL_RECORDS, changes_df)
    return database.read(INTERNAL_RECORDS)


def merge_internal_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each user's latest change into the staged internal table, regardless of arrival order."""
    inputs = Inputs(spark, data_dir)
    database = _get_job_database(spark, warehouse_dir, CURRENT_INTERNAL)
    target = KeyedTable(
        database, CURRENT_INTERNAL, ["user_id"], remembers_removals=True
    )
    if not target.exists():
        with database.transaction() as transaction:
            target.upsert(
                transaction,
                changes.build_internal_baseline(inputs.internal, inputs.vocabulary),
            )

    def apply_batch(transaction: Transaction, month: str, batch: Batch) -> None:
        existing_df = target.read_for(
            _get_affected_users(batch), isnotnull("change_id"), with_removed=True
        )
        updates_df = changes.get_internal_upserts(
            existing_df, batch[INTERNAL], inputs.vocabulary
        )
        target.upsert(transaction, updates_df, remove_where=col("is_deleted"))

    apply_monthly_batches(database, inputs, [INTERNAL], apply_batch)
    return target.read().select("user_id", *INTERNAL_FIELDS, "change_id")


def incremental_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the per-user reconciliation from both feeds, rewriting only the affected users."""
    inputs = Inputs(spark, data_dir)
    database = _get_job_database(spark, warehouse_dir, CURRENT_RECONCILIATION)
    target = KeyedTable(
        database, CURRENT_RECONCILIATION, ["user_id"], remembers_removals=True
    )
    if not target.exists():
        with database.transaction() as transaction:
            target.upsert(
                transaction, changes.build_comparison_baseline(inputs.compared_users())
            )

    def apply_batch(transaction: Transaction, month: str, batch: Batch) -> None:
        existing_df = target.read_for(_get_affected_users(batch), with_removed=True)
        updates_df = changes.update_comparison(existing_df, batch, inputs.vocabulary)
        target.upsert(
            transaction, updates_df, remove_where=~changes.exists_in_either_system()
        )

    apply_monthly_batches(database, inputs, SYSTEMS, apply_batch)
    return to_reconciled_table(target.read())


def apply_monthly_batches(
    database: Database,
    inputs: Inputs,
    systems: Sequence[System],
    apply_batch: Callable[[Transaction, str, Batch], None],
) -> None:
    """Call ``apply_batch`` for each arrival month in the unprocessed feed files.

    The new files discovered by a run form one *delivery*. An incomplete delivery is resumed first.
    """

    def process_delivery(
        feeds: Batch, months: list[str], delivery_id: int, files_df: DataFrame | None
    ) -> None:
        for batch_number, month in enumerate(months, start=1):
            start = timestamp_literal(f"{month}-01")
            received_at = col("received_at")
            in_month = (received_at >= start) & (
                received_at < start + expr("INTERVAL 1 MONTH")
            )
            with scratch_scope(), database.transaction() as transaction:
                apply_batch(
                    transaction,
                    month,
                    {system: feeds[system].filter(in_month) for system in systems},
                )
                if files_df is not None and batch_number == 1:
                    transaction.extend(
                        FEED_FILES, files_df.withColumn(_DELIVERY, lit(delivery_id))
                    )
                transaction.record(_DELIVERY, [delivery_id, months[batch_number:]])
                transaction.record(
                    _LATEST_MONTH, max(month, database.progress(_LATEST_MONTH, ""))
                )
            log.info(
                "applied the new arrivals of %s to %s", month, database.folder.path
            )

    files_df = union_by_name(
        inputs.files(system.feed).withColumn("feed", lit(system.feed))
        for system in systems
    )
    last_delivery_id, pending_months = database.progress(_DELIVERY, [0, []])
    if pending_months:
        pending_files_df = database.read(FEED_FILES).filter(
            col(_DELIVERY) == last_delivery_id
        )
        feeds = _read_files(
            inputs,
            systems,
            files_df.join(pending_files_df, files_df.columns, "left_semi"),
        )
        process_delivery(feeds, pending_months, last_delivery_id, None)
    if last_delivery_id:
        files_df = files_df.join(
            database.read(FEED_FILES), files_df.columns, "left_anti"
        )
    feeds = _read_files(inputs, systems, files_df)
    process_delivery(feeds, _list_batch_months(feeds), last_delivery_id + 1, files_df)


def _read_files(
    inputs: Inputs, systems: Sequence[System], files_df: DataFrame
) -> Batch:
    feed_paths = files_df.select("feed", "path").collect()
    return {
        system: inputs.read_files(
            system.feed, [path for feed, path in feed_paths if feed == system.feed]
        )
        for system in systems
    }


def _list_batch_months(feeds: Batch) -> list[str]:
    dates_df = union_by_name(
        df.select(col("received_at").cast("date")) for df in feeds.values()
    )
    months_df = dates_df.distinct().select(month_label(col("received_at")))
    return sorted({month for (month,) in months_df.collect()})


def _get_affected_users(batch: Batch) -> DataFrame:
    ids_df = union_by_name(
        df.select(col(system.id).alias("user_id")) for system, df in batch.items()
    )
    return materialize(ids_df.distinct())


def _get_job_database(
    spark: SparkSession, warehouse_dir: str | None, table: str
) -> Database:
    """Return the job's dedicated database, so that different jobs can run concurrently."""
    return Warehouse(spark, warehouse_dir).database(table)
