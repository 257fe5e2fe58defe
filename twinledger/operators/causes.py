"""Root cause analysis of discrepancies, using evidence from the exports and change feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from twinledger.functions.columns import first_matching_label, labels_where
from twinledger.functions.times import from_utc, local_date, parse_timestamp, seconds
from twinledger.model import (
    BILLING,
    DOUBLE_WRITE_SECONDS,
    INTERNAL,
    OPEN_END_DATE,
    TOLERANCE_SECONDS,
    System,
)
from twinledger.operators.breakdowns import detect_daily_missing_anomalies
from twinledger.operators.changes import (
    exists_in_either_system,
    build_comparison_baseline,
    update_comparison,
)
from twinledger.operators.frames import union_by_name
from twinledger.operators.orphans import (
    link_by_canonical_id,
    find_match_candidates,
    resolve_matches,
)
from twinledger.operators.reconcile import compare_export_users, is_late, is_mismatched
from twinledger.operators.skew import broadcast_if_small, split_join
from twinledger.operators.staging import deduplicate_internal
from twinledger.operators.sync import join_arrival_gaps, find_arrival_gaps
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

DOUBLE_WRITE = "double_write"
PROVIDER_OUTAGE = "provider_outage"
SYNC_DELAY = "sync_delay"
LOST_UPDATE = "lost_update"

# Maximum delivery retry window. Timestamps further apart belong to different events.
MAX_SYNC_DELAY_SECONDS = 9 * 24 * 3600
_MISSING = ("missing_in_billing", "missing_in_internal")


def attribute_causes(
    exports: Mapping[System, DataFrame],
    feeds: Mapping[System, DataFrame],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Return the likely ``root_cause`` and its ``evidence`` for each user and ``disagreement``.

    A discrepancy is ``in_export``, ``still_open`` after applying the change feeds, or both. It is
    evaluated in the comparison where it first appears, and ``event_at`` is the user's latest event
    time in that comparison, in UTC+8. :func:`_root_cause_rules` lists the rules in priority order.
    If none matches, the cause defaults to a lost update and ``by_elimination`` is set.
    """
    baseline_df = compare_export_users(exports[INTERNAL], exports[BILLING], vocabulary)
    baseline_df = build_comparison_baseline(materialize(baseline_df))
    current_df = update_comparison(baseline_df, feeds, vocabulary, with_untouched=True)
    discrepancies_df = materialize(
        _combine_disagreements(
            baseline_df, current_df.filter(exists_in_either_system())
        )
    )

    outage_days_df = (
        detect_daily_missing_anomalies(baseline_df)
        .filter("anomalous")
        .select("activation_date", "anomalous")
    )
    changes_df = union_by_name(
        feed_df.select(col(system.id).alias("user_id"), "changed_at", "received_at")
        for system, feed_df in feeds.items()
    )
    activity_df = changes_df.groupBy("user_id").agg(
        F.min("changed_at").alias("first_change"),
        F.max("received_at").alias("last_arrival"),
    )
    evidence_df = (
        join_arrival_gaps(
            discrepancies_df, "event_at", find_arrival_gaps(feeds[BILLING]), "left"
        )
        .join(
            broadcast_if_small(materialize(outage_days_df)), "activation_date", "left"
        )
        .join(activity_df, "user_id", "left")
        .join(_find_double_writes(exports[INTERNAL]), "user_id", "left")
        .join(_find_misspelt_ids(discrepancies_df, baseline_df), "user_id", "left")
        .withColumn("feeds_end", changes_df.agg(F.max("changed_at")).scalar())
    )
    rule_exprs = [
        when(
            cond,
            struct(lit(cause).alias("root_cause"), lit(evidence).alias("evidence")),
        )
        for cause, evidence, cond in _root_cause_rules()
    ]
    fallback_evidence = first_matching_label(
        {
            "other_system_never_followed": ~col("in_export"),
            "healed_only_by_a_much_later_change": ~col("still_open"),
        },
        "unhealed_since_the_export",
    )
    return evidence_df.withColumn("verdict", coalesce(*rule_exprs)).select(
        "user_id",
        "disagreement",
        coalesce("verdict.root_cause", lit(LOST_UPDATE)).alias("root_cause"),
        coalesce("verdict.evidence", fallback_evidence).alias("evidence"),
        isnull("verdict").alias("by_elimination"),
        "event_at",
        "in_export",
        "still_open",
    )


def _root_cause_rules() -> list[tuple[str, str, Column]]:
    """Return (cause, evidence, condition) rules in priority order. The first match applies."""

    def has_type(*discrepancy_types: str) -> Column:
        return col("disagreement").isin(*discrepancy_types)

    in_export = col("in_export")
    is_new = ~col("in_export")
    is_resolved = ~col("still_open")
    retry_window = seconds(MAX_SYNC_DELAY_SECONDS)
    is_duplicate = has_type("duplicate_internal_record")
    has_write_conflict = (has_type("status_mismatch") & col("rival_status")) | (
        has_type("plan_mismatch") & col("rival_plan")
    )
    in_arrival_gap = col("silent_from").isNotNull()
    missing_on_outage_day = has_type("missing_in_billing") & col("anomalous")
    is_sync_lag = has_type("late_activation") & (col("delay") <= retry_window)
    changed_in_retry_window = col("first_change") - col("event_at") <= retry_window
    in_flight = col("feeds_end") - col("last_arrival") <= seconds(TOLERANCE_SECONDS)
    return [
        (
            DOUBLE_WRITE,
            "written_twice_within_seconds",
            is_duplicate & (col("twin_writes") > 1),
        ),
        (DOUBLE_WRITE, "appended_instead_of_overwritten", is_duplicate),
        (DOUBLE_WRITE, "one_of_two_rival_writes_kept", in_export & has_write_conflict),
        (
            LOST_UPDATE,
            "filed_under_a_misspelt_id",
            has_type(*_MISSING) & col("is_misspelt"),
        ),
        (PROVIDER_OUTAGE, "changed_while_provider_was_silent", is_new & in_arrival_gap),
        (
            PROVIDER_OUTAGE,
            "activated_on_an_outage_day",
            in_export & missing_on_outage_day,
        ),
        (SYNC_DELAY, "recorded_by_both_but_apart", is_sync_lag),
        (
            SYNC_DELAY,
            "healed_soon_after_the_export",
            is_resolved & changed_in_retry_window,
        ),
        (SYNC_DELAY, "arrived_too_recently_to_have_synced", is_new & in_flight),
    ]


def _combine_disagreements(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Merge the discrepancies from both comparisons, preferring details from the baseline."""
    joined_df = _extract_disagreements(baseline_df, "before").join(
        _extract_disagreements(current_df, "after"), ["user_id", "disagreement"], "full"
    )
    return joined_df.withColumn("details", coalesce("before", "after")).select(
        "user_id",
        "disagreement",
        "details.*",
        col("before").isNotNull().alias("in_export"),
        col("after").isNotNull().alias("still_open"),
    )


def _extract_disagreements(comparison_df: DataFrame, details_alias: str) -> DataFrame:
    conditions = {
        **{flag: col(flag) for flag in (*_MISSING, "duplicate_internal_record")},
        "status_mismatch": is_mismatched(),
        "plan_mismatch": col("internal_plan") != col("billing_plan"),
        # Skip ended subscriptions: their timing uses the start date, which doesn't reflect sync lag.
        "late_activation": is_late() & (col("internal_end_date") == OPEN_END_DATE),
    }
    activated_at = col("activation_timestamp")
    paid_at = col("payment_timestamp")
    changed_at = greatest("internal_version.changed_at", "billing_version.changed_at")
    details = struct(
        "in_internal",
        local_date(activated_at).alias("activation_date"),
        F.abs(activated_at - paid_at).alias("delay"),
        coalesce(changed_at, from_utc(greatest(activated_at, paid_at))).alias(
            "event_at"
        ),
    )
    return (
        comparison_df.withColumn("disagreement", explode(labels_where(conditions)))
        .filter(col("disagreement").isNotNull())
        .select("user_id", "disagreement", details.alias(details_alias))
    )


def _find_misspelt_ids(
    discrepancies_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Find orphan ids that match the other system after normalization or within one edit."""
    orphans_df = discrepancies_df.filter(col("disagreement").isin(*_MISSING))
    variants_df = link_by_canonical_id(orphans_df).filter(
        col("user_id") != col("customer_id")
    )
    matches_df = union_by_name(
        [variants_df, resolve_matches(find_match_candidates(baseline_df))]
    )
    ids_df = matches_df.select(
        explode(array("user_id", "customer_id")).alias("user_id")
    )
    return ids_df.distinct().withColumn("is_misspelt", lit(True))


def _find_double_writes(export_df: DataFrame) -> DataFrame:
    """Count near-simultaneous writes per duplicated user and flag plan or status conflicts.

    Only rows written within ``DOUBLE_WRITE_SECONDS`` of the row retained by deduplication are
    considered, including that row itself.
    """
    deduped_df = (
        deduplicate_internal(export_df)
        .filter("is_duplicated")
        .select("user_id", struct("plan", "status", "last_updated").alias("kept"))
    )
    time_diff = F.abs(
        parse_timestamp("last_updated") - parse_timestamp("kept.last_updated")
    )
    same_raw_timestamp = col("last_updated").eqNullSafe(col("kept.last_updated"))
    return (
        split_join(export_df, deduped_df, "user_id", "inner")
        .filter(same_raw_timestamp | (time_diff <= seconds(DOUBLE_WRITE_SECONDS)))
        .groupBy("user_id")
        .agg(
            count("*").alias("twin_writes"),
            *(
                bool_or(col(field) != col("kept")[field]).alias(f"rival_{field}")
                for field in ("plan", "status")
            ),
        )
    )
