"""Feature engineering on reconciled users for the three models in :mod:`.learning`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    datediff,
    explode,
    floor,
    hour,
    levenshtein,
    lit,
    log1p,
    log2,
    signum,
    struct,
    weekday,
    when,
)

from twinledger.functions.columns import is_true
from twinledger.functions.text import canonical_id
from twinledger.functions.times import from_utc, local_date, parse_date
from twinledger.model import CANCELED
from twinledger.operators.learning import with_amounts, with_features
from twinledger.operators.reconcile import is_late, is_timed
from twinledger.operators.skew import hot_keys, split_join
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Add features derived from ``plan`` and the UTC ``payment_timestamp``."""
    paid_at_local = from_utc(col("payment_timestamp"))
    part_of_day = floor(hour(paid_at_local) / 6)
    return with_features(
        payments,
        {
            "plan": col("plan"),
            "hour": hour(paid_at_local),
            "part_of_day": part_of_day,
            "weekday": weekday(paid_at_local.cast("date")),
            "plan_and_hour": concat_ws("|", "plan", hour(paid_at_local)),
        },
    )


def build_late_activation_examples(users: DataFrame) -> DataFrame:
    """Build examples labelled ``is_late`` from timed, non-canceled subscriptions."""
    subscriptions = users.filter(is_timed() & ~col("is_canceled_subscription")).select(
        "user_id",
        _is_holdout_user(),
        is_late().alias("is_late"),
        "plan",
        "payment_timestamp",
    )
    return build_payment_features(subscriptions).drop("plan", "payment_timestamp")


def build_subscription_features(users: DataFrame, export_date: date) -> DataFrame:
    """Add features for reconciliation findings, age and time to renewal as of ``export_date``."""
    renewal_date = local_date(col("billing_current_period_end_timestamp"))
    finding_columns = ("plan", "billing_status", "activation_timeliness")
    return with_features(
        users,
        {
            **{
                column: col(column)
                for column in (*finding_columns, "mismatched_status")
            },
            "findings": concat_ws("|", *finding_columns),
            "age": _signed_log_bucket(
                datediff(lit(export_date), parse_date("internal_start_date"))
            ),
            "time_to_renewal": _signed_log_bucket(
                datediff(renewal_date, lit(export_date))
            ),
        },
    )


def build_cancellation_examples(
    users: DataFrame, billing_feed: DataFrame, vocabulary: Vocabulary, export_date: date
) -> DataFrame:
    """Build examples from non-canceled subscriptions that exist in billing.

    The ``will_cancel`` label comes from the billing change feed.
    """
    canceled = (
        vocabulary.map_status(billing_feed)
        .filter(~col("is_deleted") & (col("status") == CANCELED))
        .select(col("customer_id").alias("user_id"))
        .distinct()
        .withColumn("will_cancel", lit(True))
    )
    subscriptions = users.filter(col("in_billing") & ~col("is_canceled_subscription"))
    return (
        build_subscription_features(subscriptions, export_date)
        .drop(*users.drop("user_id").columns)
        .join(canceled, "user_id", "left")
        .withColumns(
            {"held_out": _is_holdout_user(), "will_cancel": is_true(col("will_cancel"))}
        )
    )


def build_pair_features(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add id and record similarity features to (``user_id``, ``customer_id``) pairs."""
    candidate_ids = pairs.select(
        explode(array("user_id", "customer_id")).alias("user_id")
    ).distinct()
    records = materialize(
        users.join(candidate_ids, "user_id", "left_semi").select(
            "user_id",
            when(col("in_internal"), _internal_record()).alias("app"),
            when(col("in_billing"), _billing_record()).alias("provider"),
        )
    )
    lookups = {
        "user_id": records.select("user_id", "app"),
        "customer_id": records.select(col("user_id").alias("customer_id"), "provider"),
    }
    joined = pairs
    for key, lookup in lookups.items():
        joined = split_join(joined, lookup, key, "left", hot_keys(pairs, key))

    app, provider = col("app"), col("provider")
    joined = joined.withColumn(
        "edits", levenshtein(*(canonical_id(col(key)) for key in lookups))
    )
    edit_distance = col("edits")
    hours_apart = F.abs(app["at"] - provider["at"]).cast("bigint") / 3600
    close_in_time = hours_apart <= 48
    features = {
        "edits": edit_distance,
        "nearly_equal": edit_distance.between(0, 2),
        "hours_apart": _signed_log_bucket(hours_apart),
        "close_in_time": close_in_time,
        "edits_and_time": concat_ws("|", edit_distance, close_in_time),
        **{
            f"same_{field}": app[field] == provider[field]
            for field in ("plan", "status", "end")
        },
    }
    # A numeric feature lets the model rank pairs at edit distances not seen in training.
    featurized = with_amounts(
        with_features(joined, features), {"log_edits": log1p(edit_distance)}
    )
    return featurized.drop("app", "provider", "edits")


def _internal_record() -> Column:
    return struct(
        col("internal_plan").alias("plan"),
        col("internal_status").alias("status"),
        col("activation_timestamp").alias("at"),
        parse_date("internal_end_date").alias("end"),
    )


def _billing_record() -> Column:
    return struct(
        col("billing_plan").alias("plan"),
        col("billing_status").alias("status"),
        col("payment_timestamp").alias("at"),
        local_date(col("billing_canceled_at_timestamp")).alias("end"),
    )


def _is_holdout_user() -> Column:
    """Flag users whose id ends in a digit as the holdout set for measuring accuracy."""
    return col("user_id").rlike(r"[0-9]\z").alias("held_out")


def _signed_log_bucket(value: Column) -> Column:
    """Bucket ``value`` on a signed log2 scale, with bucket widths doubling away from zero."""
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("int")
