"""Remediation for reconciled users: golden records, app corrections and provider requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, least, lit, when

from twinledger.functions.columns import first_matching_label
from twinledger.functions.times import local_date, parse_date
from twinledger.model import BILLING, INTERNAL, NO_VALUE, System
from twinledger.operators.reconcile import is_mismatched, is_missing

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def build_golden_records(users: DataFrame) -> DataFrame:
    """Build one golden record per user.

    The app is the source of truth for plan and start date, and billing for status and end date.
    """

    def source_system(field: str, *systems: System) -> Column:
        has_value = {
            system.name: col(f"{system.name}_{field}").isNotNull() for system in systems
        }
        return first_matching_label(has_value).alias(f"{field}_source")

    return users.select(
        "user_id",
        coalesce("internal_plan", "billing_plan").alias("plan"),
        coalesce("billing_status", "internal_status").alias("status"),
        coalesce(parse_date("internal_start_date"), _billing_start_date()).alias(
            "start_date"
        ),
        coalesce(_billing_end_date(), parse_date("internal_end_date")).alias(
            "end_date"
        ),
        source_system("plan", INTERNAL, BILLING),
        source_system("status", BILLING, INTERNAL),
        (is_missing() | is_mismatched()).alias("needs_review"),
    )


def correct_internal_records(users: DataFrame) -> DataFrame:
    """Return the app's staged rows with missing users and mismatches upserted from billing."""
    needs_insert = col("missing_in_internal")
    needs_upsert = needs_insert | is_mismatched()

    def merge_field(field: str, billing_value: Column, condition: Column) -> Column:
        return (
            when(condition, billing_value)
            .otherwise(col(f"internal_{field}"))
            .alias(field)
        )

    return users.select(
        "user_id",
        merge_field("plan", col("billing_plan"), needs_insert),
        merge_field("status", col("billing_status"), needs_upsert),
        merge_field("start_date", _billing_start_date().cast("string"), needs_insert),
        merge_field("end_date", _billing_end_date().cast("string"), needs_upsert),
        first_matching_label(
            {INSERTED: needs_insert, UPDATED: needs_upsert}, UNCHANGED
        ).alias("action"),
        col("internal_status").alias("previous_status"),
    )


def find_unbilled_access(users: DataFrame, cutoff: date) -> DataFrame:
    """Return the users missing from billing, with their days of access before ``cutoff``."""
    unbilled_users = users.filter(col("in_internal") & ~col("in_billing")).select(
        "user_id",
        col("internal_plan").alias("plan"),
        coalesce("internal_status", lit(NO_VALUE)).alias("internal_status"),
        parse_date("internal_start_date").alias("access_from"),
        least(parse_date("internal_end_date"), lit(cutoff)).alias("access_until"),
    )
    days = datediff("access_until", "access_from")
    return unbilled_users.withColumn("unbilled_days", when(days < 0, 0).otherwise(days))


def _billing_start_date() -> Column:
    return local_date(col("billing_current_period_start_timestamp"))


def _billing_end_date() -> Column:
    return local_date(col("billing_canceled_at_timestamp"))
