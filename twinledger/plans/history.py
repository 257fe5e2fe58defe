"""Change feed analysis of the causes, duration and resolution of mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.model import BILLING, INTERNAL, TOLERANCE_SECONDS
from twinledger.operators import causes, history, sync
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Warehouse


def subscription_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the version history of internal subscriptions, excluding duplicate writes."""
    inputs = Inputs(spark, data_dir)
    versions_df = history.build_version_history(
        inputs.internal, inputs.table(INTERNAL.feed)
    )
    return Warehouse(spark, warehouse_dir).core.replace(
        "subscription_history", versions_df
    )


def daily_reconciliation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, mismatched and missing users at the end of each day."""
    inputs = Inputs(spark, data_dir)
    return history.count_daily_agreement(
        inputs.compared_users(), inputs.feeds, inputs.vocabulary
    )


def status_mismatch_episodes(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find each user's status mismatches lasting beyond the tolerance, and when they resolved."""
    inputs = Inputs(spark, data_dir)
    return history.find_mismatch_episodes(
        inputs.compared_users(), inputs.feeds, inputs.vocabulary, tolerance_seconds
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription status transitions in each system."""
    inputs = Inputs(spark, data_dir)
    return history.count_status_transitions(inputs.feeds, inputs.vocabulary)


def stuck_trial_payments(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find payments after which the internal system kept the user on trial beyond the tolerance."""
    inputs = Inputs(spark, data_dir)
    return history.find_payments_stuck_on_trial(
        inputs.staged_internal(), inputs.feeds, inputs.vocabulary, tolerance_seconds
    )


def provider_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing status as of each internal write, and whether it had been received."""
    inputs = Inputs(spark, data_dir)
    writes_df = inputs.table(INTERNAL.feed).selectExpr(
        "change_id", "user_id", "changed_at AS as_of"
    )
    return history.get_provider_status_as_of(
        writes_df.distinct(),
        inputs.billing,
        inputs.table(BILLING.feed),
        inputs.vocabulary,
    )


def provider_outage_windows(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find intervals in which no billing changes arrived while the internal system was active."""
    return sync.detect_provider_outages(
        Inputs(spark, data_dir).feeds, tolerance_seconds
    )


def root_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each mismatch to an outage, a sync delay, a lost update or a duplicate write."""
    inputs = Inputs(spark, data_dir)
    return causes.attribute_causes(inputs.exports, inputs.feeds, inputs.vocabulary)
