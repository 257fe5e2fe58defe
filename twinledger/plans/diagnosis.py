"""Column profiling and duplicate analysis for the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.model import INTERNAL, TOLERANCE_SECONDS
from twinledger.operators import duplicates, periods, profiling, staging
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Warehouse


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, distinct values, lengths and most frequent value."""
    exports = Inputs(spark, data_dir).exports
    return profiling.profile_columns(
        {system.export: df.select(*system.columns) for system, df in exports.items()}
    )


def unmapped_vocabulary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List plan and status values missing from the lookups, which staging would silently lose."""
    inputs = Inputs(spark, data_dir)
    return profiling.count_unmapped_values(inputs.exports, inputs.vocabulary)


def suggest_vocabulary_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a mapping for each unmapped value, based on the same users in the other system."""
    inputs = Inputs(spark, data_dir)
    return profiling.suggest_mappings(
        inputs.exports, inputs.compared_users(), inputs.vocabulary
    )


def duplicate_key_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each ID in both systems as unique or duplicated."""
    return duplicates.flag_duplicates(Inputs(spark, data_dir).exports)


def diagnose_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicated IDs as exact duplicates, appended history or conflicting records."""
    return duplicates.classify_duplicates(Inputs(spark, data_dir).exports)


def latest_internal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified raw row that deduplication keeps for each internal user."""
    return staging.deduplicate_internal(Inputs(spark, data_dir).internal).select(
        *INTERNAL.columns
    )


def superseded_internal_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the audit table of rows dropped by deduplication, ranked after the retained row."""
    superseded_df = duplicates.get_superseded_rows(Inputs(spark, data_dir).internal)
    return Warehouse(spark, warehouse_dir).audit.replace(
        "superseded_internal_rows", superseded_df
    )


def billing_period_breaks(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find gaps and overlaps between a customer's billing periods that exceed the tolerance."""
    return periods.find_gaps_and_overlaps(
        Inputs(spark, data_dir).billing, tolerance_seconds
    )
