"""Read-only reconciliation reports that compare the two exports directly from the raw tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from twinledger.model import EXPORT_DATE, HISTORY_START, STANDARD_TIMING, TimingRule
from twinledger.operators import breakdowns, periods, reconcile
from twinledger.plans.inputs import Inputs


def reconcile_one_row_per_user(
    spark: SparkSession, data_dir: str, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Reconcile each identified user once, against their latest billing period."""
    return reconcile.to_reconciled_table(Inputs(spark, data_dir).compared_users(timing))


def classify_users(
    spark: SparkSession, data_dir: str, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Classify each user as missing from one system, duplicated, mismatched or matched."""
    return reconcile.classify(Inputs(spark, data_dir).compared_users(timing))


def summarize_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and share of the subscriber base for each classification."""
    return breakdowns.compute_classification_shares(classify_users(spark, data_dir))


def count_status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and billing rows for each pair of mismatched statuses."""
    return breakdowns.count_status_mismatches(Inputs(spark, data_dir).compared_rows())


def summarize_missing_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscribers missing from either system by plan and status."""
    return breakdowns.count_missing_by_plan_and_status(
        Inputs(spark, data_dir).compared_users()
    )


def field_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level mismatches that remain after standardization."""
    return breakdowns.find_field_mismatches(Inputs(spark, data_dir).compared_users())


def compute_issue_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, mismatched and late users by start month and plan, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return breakdowns.compute_cohort_rates(inputs.compared_users(), inputs.vocabulary)


def detect_missing_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a spike in activations missing from billing suggests an outage."""
    return breakdowns.detect_daily_missing_anomalies(
        Inputs(spark, data_dir).compared_users()
    )


def compare_daily_access_to_billing(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Count users with unbilled access and billed users without access, per pre-export day."""
    inputs = Inputs(spark, data_dir)
    last_day = export_date - timedelta(days=1)
    return periods.compute_daily_coverage(
        inputs.staged_internal(), inputs.billing, first_day, last_day
    )
