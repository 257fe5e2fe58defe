"""Jobs that build the warehouse's staging and core tables, each from its stored upstream layer."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twinledger.functions.stamps import (
    SOURCE_WRITE_TIME,
    core_audit_columns,
    staging_audit_columns,
)
from twinledger.model import (
    BILLING,
    INTERNAL,
    STANDARD_POLICY,
    STANDARD_TIMING,
    SYSTEMS,
    IssuePolicy,
    System,
    TimingRule,
)
from twinledger.operators import issues, reconcile, staging
from twinledger.operators.frames import observe_counts
from twinledger.operators.skew import hot_keys_from_counts
from twinledger.plans.inputs import Inputs
from twinledger.session import run_concurrently
from twinledger.sources.database import Database, Transaction, Warehouse
from twinledger.sources.scratch import materialize

log = logging.getLogger(__name__)

RECONCILED = "reconciled_subscriptions"
USER_ISSUES = "user_issues"
USER_ISSUES_CSV = "user_issues_csv"
ISSUE_COLUMNS = ("user_id", "category", "dq_issue", "dq_issue_risk_level")

_HOT_IDS = "hot_billing_ids"
_USER_KEY = ("user_id",)
_STAGED_FLAGS = ("is_duplicated", "dw_source_id", "dw_is_deleted")


def stage_internal_subscriptions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the internal staging table with each user's latest row, standardized and flagged."""
    with Warehouse(spark, warehouse_dir).staging.transaction() as transaction:
        staged_df = write_staging(
            transaction, Inputs(spark, data_dir), INTERNAL, strict
        )
    return staged_df.select("user_id", *staging.INTERNAL_FIELDS, *_STAGED_FLAGS)


def stage_billing_subscriptions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the billing staging table, mapping all rows to internal column names and values."""
    with Warehouse(spark, warehouse_dir).staging.transaction() as transaction:
        staged_df = write_staging(transaction, Inputs(spark, data_dir), BILLING, strict)
    return staged_df.select("user_id", *staging.BILLING_FIELDS, *_STAGED_FLAGS)


def reconcile_subscriptions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    timing: TimingRule = STANDARD_TIMING,
) -> DataFrame:
    """Stage both exports and overwrite the reconciled table, which has a row per billing row."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_staging(warehouse, Inputs(spark, data_dir))
    with warehouse.core.transaction() as transaction:
        reconciled_df = write_reconciled(transaction, warehouse.staging, timing)
    return reconciled_df.drop("start_date_diff", *core_audit_columns())


def categorize_user_issues(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    policy: IssuePolicy = STANDARD_POLICY,
    timing: TimingRule = STANDARD_TIMING,
) -> DataFrame:
    """Reconcile the exports, then overwrite the user issues table and its CSV copy."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build_staging(warehouse, inputs)
    with warehouse.core.transaction() as transaction:
        write_reconciled(transaction, warehouse.staging, timing)
        return write_issues(transaction, inputs, policy)


def build_staging(warehouse: Warehouse, inputs: Inputs) -> None:
    """Overwrite both staging tables in a single transaction."""
    with warehouse.staging.transaction() as transaction:
        write_staging_tables(transaction, inputs)


def write_staging_tables(
    transaction: Transaction, inputs: Inputs, strict: bool = False
) -> None:
    """Run :func:`write_staging` for both systems concurrently."""
    writes = [
        partial(write_staging, transaction, inputs, system, strict)
        for system in SYSTEMS
    ]
    run_concurrently(inputs.spark, writes)


def write_staging(
    transaction: Transaction, inputs: Inputs, system: System, strict: bool = False
) -> DataFrame:
    """Write one system's staging table and record its row and unparseable timestamp counts.

    Unparseable timestamps are staged as null and counted across all raw rows, including superseded
    ones. With ``strict``, they fail the transaction instead. Billing IDs are counted once to derive
    both the duplicate flags and the hot keys needed by downstream joins.
    """
    raw_df = inputs.table(system.export, optional=[SOURCE_WRITE_TIME])
    if system == INTERNAL:
        staged_df = staging.stage_internal(raw_df, inputs.vocabulary)
    else:
        duplicate_counts_df = materialize(staging.count_duplicate_customers(raw_df))
        transaction.record(
            _HOT_IDS, hot_ids := hot_keys_from_counts(duplicate_counts_df)
        )
        staged_df = staging.stage_billing(
            raw_df, inputs.vocabulary, duplicate_counts_df, hot_ids
        )
    staged_df = staged_df.withColumns(staging_audit_columns())
    observed_df, observation = observe_counts(
        staged_df, unreadable_times=staged_df[staging.UNREADABLE_TIMES]
    )
    stored_df = transaction.replace(system.export, observed_df, order_by=_USER_KEY)
    metrics = observation.get
    if strict and metrics["unreadable_times"]:
        raise ValueError(
            f"{system.export} has {metrics['unreadable_times']} unreadable times"
        )
    log.info("staged %s: %s", system.export, metrics)
    transaction.record(system.export, metrics)
    return stored_df


def compare_staged(
    staging_db: Database, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Compare the two stored staging tables row by row."""
    snapshot = staging_db.snapshot()
    internal_df = snapshot.read(INTERNAL.export)
    billing_df = snapshot.read(BILLING.export)
    return reconcile.compare_rows(
        internal_df, billing_df, timing, snapshot.progress.get(_HOT_IDS)
    )


def write_reconciled(
    transaction: Transaction, staging_db: Database, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Write the reconciled table, with the start date difference as microseconds and an interval."""
    reconciled_df = reconcile.to_reconciled_table(compare_staged(staging_db, timing))
    start_date_diff = expr(
        "start_date_diff_us * INTERVAL '0 00:00:00.000001' DAY TO SECOND"
    )
    output_df = reconciled_df.withColumns(
        {"start_date_diff": start_date_diff, **core_audit_columns()}
    )
    return transaction.replace(RECONCILED, output_df, order_by=_USER_KEY)


def write_issues(
    transaction: Transaction, inputs: Inputs, policy: IssuePolicy = STANDARD_POLICY
) -> DataFrame:
    """Write the issues detected in the reconciled and raw tables, both as a table and as CSV."""
    flagged_df = issues.flag_row_issues(transaction.read(RECONCILED), policy)
    evidence_df = issues.aggregate_evidence(
        inputs.exports, inputs.vocabulary, flagged_df
    )
    findings_df = evidence_df.select(
        *flagged_df.columns, *issues.build_flag_columns(issues.raw_rules())
    )
    issues_df = issues.unpivot_issues(findings_df)
    categorized_df = issues.categorize(issues_df, inputs.severities).select(
        *ISSUE_COLUMNS
    )
    stored_df = transaction.replace(USER_ISSUES, categorized_df, order_by=_USER_KEY)
    transaction.replace(USER_ISSUES_CSV, stored_df, file_format="csv")
    return stored_df
