"""Remediation jobs that publish golden records and backfills for both systems."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twinledger.model import EXPORT_DATE, STATE_COLUMNS
from twinledger.operators import reconcile, remedies, staging
from twinledger.operators.frames import observe_counts
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Warehouse

log = logging.getLogger(__name__)

TRUSTED = "trusted_subscriptions"
BACKFILLED = "backfilled_internal_subscriptions"
PROVIDER_REQUEST = "provider_backfill_request"
PROVIDER_REQUEST_CSV = "provider_backfill_request_csv"


def build_trusted_subscriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the trusted table, taking each field from its system of record."""
    golden_df = remedies.build_golden_records(Inputs(spark, data_dir).compared_users())
    return Warehouse(spark, warehouse_dir).core.replace(TRUSTED, golden_df)


def backfill_internal_from_billing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert billing records into a stored copy of the staged internal table.

    Missing users are inserted and mismatched statuses are updated. The copy is created on the
    first run. The merge is idempotent: rerunning it with the same export changes no records.
    """
    inputs = Inputs(spark, data_dir)
    database = Warehouse(spark, warehouse_dir).staging
    if not database.has(BACKFILLED):
        staged_df = inputs.staged_internal().dropna(subset="user_id")
        database.replace(BACKFILLED, staged_df.select("user_id", *STATE_COLUMNS))
    target_df = database.read(BACKFILLED).withColumn(
        "last_updated_timestamp", lit(None).cast("timestamp_ntz")
    )
    billing_df = staging.standardize_billing(inputs.billing, inputs.vocabulary)
    merged_df, counts = observe_counts(
        remedies.correct_internal_records(
            reconcile.compare_users(target_df, billing_df)
        ),
        **{
            action: col("action") == action
            for action in (remedies.INSERTED, remedies.UPDATED)
        },
    )
    with database.transaction() as transaction:
        stored_df = transaction.replace(BACKFILLED, merged_df)
        transaction.record(BACKFILLED, counts.get)
    log.info("merged billing into %s: %s", BACKFILLED, database.progress(BACKFILLED))
    return stored_df


def provider_backfill_request(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Rebuild the table and CSV of subscribers missing from billing, with their unbilled days."""
    request_df = remedies.find_unbilled_access(
        Inputs(spark, data_dir).compared_users(), export_date
    )
    core = Warehouse(spark, warehouse_dir).core
    with core.transaction() as transaction:
        stored_df = transaction.replace(PROVIDER_REQUEST, request_df)
        transaction.replace(PROVIDER_REQUEST_CSV, stored_df, file_format="csv")
    log.info("the request is in %s", *core.locations(PROVIDER_REQUEST_CSV))
    return stored_df
