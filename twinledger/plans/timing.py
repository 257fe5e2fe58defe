"""Reports on the delay between payment and activation, and on its tolerance threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.model import STANDARD_TIMING, TimingRule
from twinledger.operators import breakdowns, delays, regimes
from twinledger.plans.inputs import Inputs


def compute_activation_timing(
    spark: SparkSession, data_dir: str, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Compute and label the activation delay for each billing row and each user without one."""
    compared_df = Inputs(spark, data_dir).compared_rows(timing)
    return compared_df.select(
        "user_id",
        "activation_timestamp",
        "payment_timestamp",
        "start_date_diff_us",
        "activation_speed",
        "activation_timeliness",
    )


def activation_breakdown(
    spark: SparkSession, data_dir: str, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Count users by activation speed and timeliness, with their share of the subscriber base."""
    return breakdowns.compute_activation_shares(
        Inputs(spark, data_dir).compared_users(timing)
    )


def compare_activation_day_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activation speed labels under UTC and local-time day boundaries."""
    return breakdowns.compare_utc_and_local_days(
        Inputs(spark, data_dir).compared_rows()
    )


def sweep_tolerances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who would match at tolerances ranging from zero to one day."""
    return breakdowns.sweep_tolerances(Inputs(spark, data_dir).compared_users())


def compute_activation_delay_percentiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of the delay for each plan."""
    return delays.compute_exact_percentiles(_build_delay_histogram(spark, data_dir))


def compute_clipped_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's baseline delay by iteratively removing outliers until none remain."""
    return delays.clip_outliers(_build_delay_histogram(spark, data_dir))


def cluster_activation_delays(
    spark: SparkSession, data_dir: str, num_bands: int = 4
) -> DataFrame:
    """Cluster activation delays into bands for comparison with the tolerance."""
    return regimes.cluster_delays(Inputs(spark, data_dir).compared_users(), num_bands)


def _build_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return delays.build_delay_histogram(inputs.compared_users(), inputs.vocabulary)
