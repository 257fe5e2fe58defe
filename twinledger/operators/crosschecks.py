"""Checks between the two systems. Each returns the offending rows, so it passes when empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, explode, lit, when

from twinledger.functions.columns import labels_where
from twinledger.operators.frames import aggregate_rows
from twinledger.operators.reconcile import is_mismatched, is_prompt

MISSING_FROM_BILLING = "missing_from_billing"
MISSING_FROM_INTERNAL = "missing_from_internal"


def unmatched_ids(internal_ids: DataFrame, billing_ids: DataFrame) -> DataFrame:
    """The ids that only one of two single-column frames holds. A null id matches nothing."""
    sightings = (
        internal_ids.toDF("user_id")
        .withColumn("is_internal", lit(True))
        .unionByName(billing_ids.toDF("user_id").withColumn("is_internal", lit(False)))
    )
    ids = sightings.groupBy("user_id").agg(
        bool_or("is_internal").alias("in_internal"),
        bool_or(~col("is_internal")).alias("in_billing"),
    )
    unmatched = ids.filter(
        col("user_id").isNull() | (col("in_internal") != col("in_billing"))
    )
    directions = labels_where(
        {
            MISSING_FROM_BILLING: col("in_internal"),
            MISSING_FROM_INTERNAL: col("in_billing"),
        }
    )
    listed = unmatched.select(explode(directions).alias("status"), "user_id")
    return listed.filter(col("status").isNotNull())


def find_status_mismatches(comparison: DataFrame) -> DataFrame:
    """The compared pairs whose standard statuses are both known and differ."""
    # Stated on the two sides' own columns, the filter turns the outer join into an inner one.
    return comparison.filter(col("internal_status") != col("billing_status")).select(
        col("user_id").alias("internal_user_id"),
        "internal_status",
        col("user_id").alias("billing_user_id"),
        "billing_status",
        "mismatched_status",
    )


def find_untimely_activations(comparison: DataFrame) -> DataFrame:
    """The compared rows that were not activated promptly after payment, unpaired ones included."""
    return comparison.filter(~is_prompt()).select(
        "user_id", "activation_speed", "activation_timeliness"
    )


def run_cross_checks(comparison: DataFrame) -> DataFrame:
    """Count the offending rows and users of all three checks in one pass over compared rows."""
    users = comparison.groupBy("user_id").agg(
        bool_or(~col("in_billing")).cast("int").alias("lacks_billing"),
        bool_or(~col("in_internal")).cast("int").alias("lacks_internal"),
        count_if(is_mismatched()).alias("mismatched"),
        count_if(~is_prompt()).alias("untimely"),
    )
    offences = {
        "check_subscriber_existence": col("lacks_billing") + col("lacks_internal"),
        "check_status_agreement": col("mismatched"),
        "check_activation_timing": col("untimely"),
    }
    verdicts = [
        {
            "check_name": name,
            "failures": coalesce(F.sum(count), lit(0)),
            "failing_users": F.count(when(count > 0, col("user_id"))),
        }
        for name, count in offences.items()
    ]
    return aggregate_rows(users, verdicts).withColumn("passed", col("failures") == 0)
