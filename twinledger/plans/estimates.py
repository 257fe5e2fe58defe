"""Approximate results from sketches and samples, for when full reconciliation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from twinledger.model import BILLING, INTERNAL, SYSTEMS, System
from twinledger.operators import breakdowns, reconcile, sampling, sketches
from twinledger.operators.crosschecks import MISSING_FROM_BILLING, MISSING_FROM_INTERNAL
from twinledger.operators.frames import union_by_name
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Database, Warehouse

ID_FILTERS = "id_filters"


def approx_subscriber_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subscribers in each export and feed, and their pairwise overlap."""
    return sketches.estimate_overlaps(_read_id_tables(Inputs(spark, data_dir)))


def approx_sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of sync lag for each system's change feed."""
    return sketches.estimate_lag_quantiles(Inputs(spark, data_dir).feeds)


def approx_heavy_ids(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters (IDs with a large share of a table's rows) without counting every ID."""
    return sketches.find_heavy_hitters(
        _read_id_tables(Inputs(spark, data_dir)), min_share
    )


def approx_missing_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a Bloom filter of each export's IDs and check the other export's IDs against it.

    Every returned ID is definitely missing; about 1 in 600 missing IDs goes undetected.
    """
    inputs = Inputs(spark, data_dir)
    filter_db = Warehouse(spark, warehouse_dir).database(ID_FILTERS)
    ids = {system: _ids(df, system) for system, df in inputs.exports.items()}
    with filter_db.transaction() as transaction:
        for system in SYSTEMS:
            num_words = sketches.compute_bloom_filter_size(ids[system])
            transaction.replace(
                system.export, sketches.build_bloom_filter(ids[system], num_words)
            )
            transaction.record(system.export, {"words": num_words})
    missing_by_status = {
        MISSING_FROM_BILLING: find_ids_absent_from_export(
            ids[INTERNAL], filter_db, BILLING
        ),
        MISSING_FROM_INTERNAL: find_ids_absent_from_export(
            ids[BILLING], filter_db, INTERNAL
        ),
    }
    return union_by_name(
        missing_df.select(lit(status).alias("status"), "user_id")
        for status, missing_df in missing_by_status.items()
    )


def find_ids_absent_from_export(
    ids_df: DataFrame, filter_db: Database, system: System
) -> DataFrame:
    """Return the ``user_id`` values absent from the stored Bloom filter of a system's export."""
    num_words = filter_db.progress(system.export)["words"]
    return sketches.find_absent_ids(
        ids_df.select("user_id"), filter_db.read(system.export), num_words
    )


def audit_sample_by_class(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of users per classification for manual review."""
    classified_df = reconcile.classify(Inputs(spark, data_dir).compared_users())
    return sampling.stratified_sample(classified_df, size, seed)


def sampled_class_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the share of each classification by reconciling a sample of subscribers."""
    inputs = Inputs(spark, data_dir)
    internal_df, billing_df = (
        sampling.sample_subscribers(inputs.exports[system], system.id, fraction, seed)
        for system in SYSTEMS
    )
    users_df = reconcile.compare_export_users(
        internal_df, billing_df, inputs.vocabulary
    )
    return breakdowns.count_by_classification(reconcile.classify(users_df)).select(
        "classification",
        col("user_count").alias("sampled_users"),
        col("base_users").alias("sample_size"),
        try_divide("user_count", "base_users").alias("estimated_share"),
    )


def _ids(df: DataFrame, system: System) -> DataFrame:
    return df.select(col(system.id).alias("user_id"))


def _read_id_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        table: _ids(inputs.table(table), system)
        for system in SYSTEMS
        for table in (system.export, system.feed)
    }
