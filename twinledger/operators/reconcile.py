"""Join the staged internal and billing records and reconcile each pair.

A *comparison* has ``user_id``, the flags ``in_internal`` and ``in_billing``, each side's staged
fields as ``internal_*`` and ``billing_*`` (null if the side is absent), and the result columns.
:func:`to_reconciled_table` converts it to the published table, replacing nulls with sentinels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from twinledger.functions.columns import first_matching_label, is_true
from twinledger.functions.times import (
    local_date,
    micros_between,
    parse_timestamp,
    seconds,
    to_utc,
)
from twinledger.model import (
    BILLING,
    CANCELED,
    INTERNAL,
    NO_DATE,
    NO_VALUE,
    OPEN_END_DATE,
    STANDARD_TIMING,
    System,
    TimingRule,
)
from twinledger.operators.skew import salted_join
from twinledger.operators.staging import (
    BILLING_FIELDS,
    INTERNAL_FIELDS,
    deduplicate_billing,
    stage_internal,
    standardize_billing,
)
from twinledger.operators.vocabulary import Vocabulary

# Values of activation_speed and activation_timeliness.
LATE_PAYMENT = "late_payment"
SAME_DAY = "same_day_activate"
CROSS_DAY = "cross_day_activate"
REASONABLE = "reasonable_timeline"
LATE_ACTIVATION = "late_activation"

# User classifications in priority order; the first that applies is assigned.
CLASSIFICATIONS = (
    "missing_in_billing",
    "missing_in_internal",
    "duplicate_internal_record",
    "status_mismatch",
    "matched",
)


def compare_rows(
    internal_df: DataFrame,
    billing_df: DataFrame,
    timing: TimingRule = STANDARD_TIMING,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Compare every billing row with its user's staged row, keeping unmatched rows and null ids.

    ``hot_keys`` are the most frequent ids in ``billing_df``; if omitted, they are found by sampling.
    """
    joined_df = salted_join(
        select_billing_side(billing_df),
        select_internal_side(internal_df),
        "user_id",
        "full",
        hot_keys,
    )
    return compare_pairs(joined_df, timing)


def compare_users(
    internal_df: DataFrame, billing_df: DataFrame, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Compare each user once, against their latest billing period. Null ids are excluded."""
    internal_side_df = select_internal_side(
        internal_df.filter(col("user_id").isNotNull())
    )
    return compare_pairs(
        internal_side_df.join(
            select_billing_side(deduplicate_billing(billing_df)), "user_id", "full"
        ),
        timing,
    )


def compare_export_users(
    internal_df: DataFrame,
    billing_df: DataFrame,
    vocabulary: Vocabulary,
    timing: TimingRule = STANDARD_TIMING,
) -> DataFrame:
    """Stage the raw exports and run :func:`compare_users`, shuffling each export once."""
    staged_df = stage_internal(internal_df, vocabulary)
    return compare_users(staged_df, standardize_billing(billing_df, vocabulary), timing)


def activation_time() -> Column:
    """Return the UTC activation timestamp of a staged internal subscription.

    Open subscriptions use their last update. Once a subscription has an end date, its last update
    is the cancellation, so the start date is used instead.
    """
    has_ended = col("end_date") != OPEN_END_DATE
    started_at = to_utc(parse_timestamp("start_date"))
    return when(has_ended, started_at).otherwise(col("last_updated_timestamp"))


def activation_speed(day_offset_hours: int) -> Column:
    """Classify activation timing relative to payment, comparing dates at the given UTC offset."""
    activated_at = col("activation_timestamp")
    paid_at = col("payment_timestamp")
    is_same_day = local_date(activated_at, day_offset_hours) == local_date(
        paid_at, day_offset_hours
    )
    return first_matching_label(
        {
            LATE_PAYMENT: activated_at < paid_at,
            SAME_DAY: is_same_day,
            CROSS_DAY: ~is_same_day,
        },
        NO_VALUE,
    )


def is_timed() -> Column:
    """Check whether the activation and payment timestamps are both non-null."""
    return (
        col("activation_timestamp").isNotNull() & col("payment_timestamp").isNotNull()
    )


def is_prompt() -> Column:
    """Check whether activation followed payment on the same day and within the tolerance."""
    return (col("activation_speed") == SAME_DAY) & (
        col("activation_timeliness") == REASONABLE
    )


def is_late() -> Column:
    return col("activation_timeliness") == LATE_ACTIVATION


def is_mismatched() -> Column:
    return col("mismatched_status") != NO_VALUE


def is_missing() -> Column:
    return col("missing_in_billing") | col("missing_in_internal")


def select_internal_side(staged_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the staged internal columns, aliased to their comparison names."""
    activation_df = staged_df.withColumn("activation_timestamp", activation_time())
    return _select_side(
        activation_df,
        INTERNAL,
        INTERNAL_FIELDS,
        "activation_timestamp",
        *passthrough_columns,
    )


def select_billing_side(staged_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the staged billing columns, aliased to their comparison names."""
    return _select_side(staged_df, BILLING, BILLING_FIELDS, *passthrough_columns)


def compare_pairs(
    joined_df: DataFrame, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """Add result columns to joined :func:`select_internal_side` and :func:`select_billing_side` rows."""
    internal_status = col("internal_status")
    billing_status = col("billing_status")
    status_pair = concat_ws("_", internal_status, billing_status)
    activated_at = col("activation_timestamp")
    paid_at = col("payment_timestamp")
    within_tolerance = F.abs(activated_at - paid_at) <= seconds(
        timing.tolerance_seconds
    )
    has_id = col("user_id").isNotNull()
    result_columns = {
        "plan": coalesce("internal_plan", "billing_plan"),
        "mismatched_status": when(
            internal_status != billing_status, status_pair
        ).otherwise(NO_VALUE),
        "is_canceled_subscription": is_true(
            (internal_status == CANCELED) | (billing_status == CANCELED)
        ),
        "start_date_diff_us": coalesce(micros_between(paid_at, activated_at), lit(0)),
        "activation_speed": activation_speed(timing.day_offset_hours),
        "activation_timeliness": first_matching_label(
            {REASONABLE: within_tolerance, LATE_ACTIVATION: ~within_tolerance}, NO_VALUE
        ),
        "missing_in_internal": has_id & ~col("in_internal"),
        "missing_in_billing": has_id & ~col("in_billing"),
    }
    return (
        joined_df.fillna(False)
        .withColumn("payment_timestamp", col("billing_current_period_start_timestamp"))
        .withColumns(result_columns)
    )


def to_reconciled_table(comparison_df: DataFrame) -> DataFrame:
    """Convert a comparison to the published schema. Both sides must include their duplicate flag."""

    def fill_nulls(default_sql: str, *columns: str) -> list[str]:
        return [f"coalesce({column}, {default_sql}) AS {column}" for column in columns]

    return comparison_df.selectExpr(
        "user_id",
        "plan",
        *fill_nulls(f"'{NO_VALUE}'", "internal_status", "billing_status"),
        "mismatched_status",
        "is_canceled_subscription",
        *fill_nulls(f"'{NO_DATE}'", "internal_start_date", "internal_end_date"),
        *fill_nulls(
            f"TIMESTAMP_NTZ '{NO_DATE}'",
            "billing_current_period_start_timestamp",
            "billing_current_period_end_timestamp",
            "internal_last_updated_timestamp",
            "billing_canceled_at_timestamp",
        ),
        "start_date_diff_us",
        "activation_speed",
        "activation_timeliness",
        "missing_in_internal",
        "missing_in_billing",
        "duplicate_internal_record",
        "duplicate_billing_record",
    )


def classify(users_df: DataFrame) -> DataFrame:
    """Assign each compared user one of :data:`CLASSIFICATIONS` and a timing tolerance flag."""
    classification = first_matching_label(
        {
            "missing_in_billing": col("missing_in_billing"),
            "missing_in_internal": col("missing_in_internal"),
            "duplicate_internal_record": col("duplicate_internal_record"),
            "status_mismatch": is_mismatched(),
        },
        "matched",
    )
    within_tolerance = when(col("activation_timeliness") != NO_VALUE, ~is_late())
    return users_df.select(
        "user_id",
        classification.alias("classification"),
        within_tolerance.alias("within_tolerance"),
    )


def _select_side(
    staged_df: DataFrame,
    system: System,
    fields: tuple[str, ...],
    *passthrough_columns: str,
) -> DataFrame:
    columns = [f"{field} AS {system.name}_{field}" for field in fields]
    if "is_duplicated" in staged_df.columns:
        columns.append(f"is_duplicated AS duplicate_{system.name}_record")
    return staged_df.selectExpr(
        "user_id", f"true AS in_{system.name}", *columns, *passthrough_columns
    )
