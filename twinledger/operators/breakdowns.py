"""Discrepancy reports built on the cross-system comparisons from :mod:`.reconcile`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from twinledger.functions.columns import first_matching_label, percent
from twinledger.functions.times import (
    MICROS_PER_SECOND,
    local_date,
    month_label,
    parse_date,
)
from twinledger.model import LOCAL_OFFSET_HOURS, NO_VALUE
from twinledger.operators.crosschecks import find_status_mismatches
from twinledger.operators.frames import aggregate_rows
from twinledger.operators.reconcile import (
    CLASSIFICATIONS,
    activation_speed,
    is_late,
    is_mismatched,
    is_missing,
    is_timed,
)
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

# Tolerances in seconds, from zero to one day.
CANDIDATE_TOLERANCES = (0, 60, 900, 3600, 7200, 21600, 86400)


def count_by_classification(classified_df: DataFrame) -> DataFrame:
    """Return ``user_count`` per classification, including zeros, and the ``base_users`` total."""
    count_exprs = [
        {
            "classification": name,
            "user_count": count_if(col("classification") == name),
            "base_users": count("*"),
        }
        for name in CLASSIFICATIONS
    ]
    return aggregate_rows(classified_df, count_exprs)


def compute_classification_shares(classified_df: DataFrame) -> DataFrame:
    """Extend :func:`count_by_classification` with each classification's percentage of all users."""
    share = percent(col("user_count"), col("base_users"))
    return count_by_classification(classified_df).withColumn("share_pct", share)


def count_status_mismatches(comparison_df: DataFrame) -> DataFrame:
    """Count users and rows for each mismatched pair of internal and billing statuses."""
    return (
        find_status_mismatches(comparison_df)
        .groupBy("internal_status", "billing_status", "mismatched_status")
        .agg(
            count_distinct("internal_user_id").alias("user_count"),
            count("*").alias("row_count"),
        )
    )


def count_missing_by_plan_and_status(users_df: DataFrame) -> DataFrame:
    """Count users missing from each system by plan and status, with their share of all users."""
    flags = ("missing_in_billing", "missing_in_internal")
    missing_side = first_matching_label({flag: col(flag) for flag in flags})
    status = coalesce("internal_status", "billing_status", lit(NO_VALUE))
    # Non-missing users form a single group so that they still count toward the total.
    counts_df = materialize(
        users_df.groupBy(
            missing_side.alias("missing_side"),
            when(is_missing(), col("plan")).alias("plan"),
            when(is_missing(), status).alias("status"),
        ).agg(count("*").alias("user_count"))
    )
    total_users = counts_df.agg(F.sum("user_count")).scalar()
    return counts_df.filter(col("missing_side").isNotNull()).withColumn(
        "share_pct", percent(col("user_count"), total_users)
    )


def compute_activation_shares(users_df: DataFrame) -> DataFrame:
    """Compute user counts and shares by activation speed and timeliness (at most seven groups)."""
    counts_df = users_df.groupBy("activation_speed", "activation_timeliness").agg(
        count("*").alias("user_count")
    )
    total_users = F.sum("user_count").over(Window.partitionBy())
    return counts_df.withColumn("share_pct", percent(col("user_count"), total_users))


def compare_utc_and_local_days(comparison_df: DataFrame) -> DataFrame:
    """Count rows and users by activation speed under UTC and local day boundaries."""
    return comparison_df.groupBy(
        activation_speed(0).alias("utc_speed"),
        activation_speed(LOCAL_OFFSET_HOURS).alias("local_speed"),
    ).agg(count("*").alias("row_count"), count_distinct("user_id").alias("user_count"))


def sweep_tolerances(
    users_df: DataFrame, tolerances: Sequence[int] = CANDIDATE_TOLERANCES
) -> DataFrame:
    """Count on-time, early and late users with timing data for each tolerance in a single pass."""

    def build_metrics(tolerance: int) -> dict[str, int | Column]:
        delay_us = col("start_date_diff_us")
        tolerance_us = tolerance * MICROS_PER_SECOND
        within_count = count_if(F.abs(delay_us) <= tolerance_us)
        return {
            "tolerance_seconds": tolerance,
            "within_users": within_count,
            "early_users": count_if(delay_us < -tolerance_us),
            "late_users": count_if(delay_us > tolerance_us),
            "within_pct": percent(within_count, count("*")),
        }

    return aggregate_rows(users_df.filter(is_timed()), map(build_metrics, tolerances))


def find_field_mismatches(users_df: DataFrame) -> DataFrame:
    """Return one row per user and mismatched field (plan, status or cancel date)."""
    column_pairs = {
        "plan": (col("internal_plan"), col("billing_plan")),
        "status": (col("internal_status"), col("billing_status")),
        "cancel_date": (
            parse_date("internal_end_date").cast("string"),
            local_date(col("billing_canceled_at_timestamp")).cast("string"),
        ),
    }
    field_structs = [
        struct(
            lit(field).alias("field"),
            internal_col.alias("internal_value"),
            billing_col.alias("billing_value"),
        )
        for field, (internal_col, billing_col) in column_pairs.items()
    ]
    return (
        users_df.filter(col("in_internal") & col("in_billing"))
        .select("user_id", inline(array(*field_structs)))
        .filter(col("internal_value") != col("billing_value"))
    )


def compute_cohort_rates(users_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute discrepancy rates by start month and plan group. Null keys mark subtotal rows."""
    month = coalesce(month_label(parse_date("internal_start_date")), lit("unknown"))
    metrics = {
        "user_count": lit(True),
        "missing_users": is_missing(),
        "mismatch_users": is_mismatched(),
        "late_users": is_late(),
        "affected_users": is_missing() | is_mismatched() | is_late(),
    }
    # Pre-aggregate by cohort because the cube quadruples its input rows.
    cohorts_df = (
        vocabulary.group_plan(users_df)
        .groupBy(month.alias("start_month"), "plan_group")
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
    )
    return (
        cohorts_df.cube("start_month", "plan_group")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("affected_pct", percent(col("affected_users"), col("user_count")))
        .drop("affected_users")
    )


def detect_daily_missing_anomalies(
    users_df: DataFrame, z_threshold: float = 4.0
) -> DataFrame:
    """Count users missing from billing per local activation date and flag anomalous dates.

    A date is anomalous when its count exceeds the binomial expectation, based on the overall
    missing rate, by more than ``z_threshold`` standard deviations.
    """
    daily_df = (
        users_df.filter(col("activation_timestamp").isNotNull())
        .groupBy(local_date(col("activation_timestamp")).alias("activation_date"))
        .agg(
            count("*").alias("user_count"),
            count_if("missing_in_billing").alias("missing_users"),
        )
    )
    # An unpartitioned window is safe here: there is one row per date regardless of user count.
    window = Window.partitionBy()
    missing_rate = F.sum("missing_users").over(window) / F.sum("user_count").over(
        window
    )
    expected = missing_rate * col("user_count")
    stddev = sqrt(expected * (1 - missing_rate))
    return daily_df.withColumns(
        {
            "expected_missing": expected,
            "anomalous": col("missing_users") - expected > z_threshold * stddev,
        }
    )
