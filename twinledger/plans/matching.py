"""Matching of orphan records whose ids differ between the two systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinledger.model import TOLERANCE_SECONDS
from twinledger.operators import orphans
from twinledger.operators.crosschecks import MISSING_FROM_BILLING
from twinledger.operators.reconcile import compare_export_users, to_reconciled_table
from twinledger.plans.inputs import Inputs
from twinledger.sources.scratch import materialize


def repair_mangled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched ids that differ only in case, padding or the provider's prefix."""
    in_internal = col("status") == MISSING_FROM_BILLING
    unmatched_df = (
        Inputs(spark, data_dir).unmatched_ids().withColumn("in_internal", in_internal)
    )
    return orphans.link_by_canonical_id(unmatched_df)


def reconcile_repaired_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user once, repairing malformed ids so they are not reported as missing."""
    inputs = Inputs(spark, data_dir)
    id_mapping_df = materialize(repair_mangled_ids(spark, data_dir))
    billing_df = orphans.remap_billing_ids(inputs.billing, id_mapping_df)
    return to_reconciled_table(
        compare_export_users(inputs.internal, billing_df, inputs.vocabulary)
    )


def find_orphan_match_candidates(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find pairs of unmatched records that are likely the same subscription with a mistyped id."""
    return orphans.find_match_candidates(
        Inputs(spark, data_dir).compared_users(), tolerance_seconds
    )


def match_orphans_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve candidate pairs into one-to-one matches, smallest time difference first."""
    return orphans.resolve_matches(find_orphan_match_candidates(spark, data_dir))


def cluster_orphans_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidate pairs into connected components, so one analyst can review each cluster."""
    return orphans.cluster_candidates(find_orphan_match_candidates(spark, data_dir))
