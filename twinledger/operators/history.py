"""Subscriber history built from the change feeds. All timestamps stay in UTC+8 wall-clock time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from twinledger.functions.columns import first_matching_label, is_true
from twinledger.functions.times import seconds
from twinledger.model import (
    ACTIVE,
    BILLING,
    CHANGE_ORDER,
    INTERNAL,
    STATE_COLUMNS,
    SYSTEMS,
    TOLERANCE_SECONDS,
    TRIAL,
    TRIAL_PLAN,
    System,
)
from twinledger.operators.frames import union_by_name
from twinledger.operators.ordered import (
    SplitWindow,
    next_non_null,
    previous_non_null,
    sum_before,
)
from twinledger.operators.staging import (
    deduplicate_billing,
    deduplicate_internal,
    standardize_billing,
)
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

AGREEMENT_STATES = (
    "matched",
    "status_mismatch",
    "missing_in_billing",
    "missing_in_internal",
)
_SIDES = tuple(system.name for system in SYSTEMS)


def extract_status_updates(
    feeds: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Union both feeds into ``user_id``, ``changed_at`` and one struct column per system.

    Each change populates its own system's struct (changed_at, change_id, is_live, status), so a
    user's maximum struct is their latest change in that system. Deletes have a null status.
    Supports streaming DataFrames.
    """
    is_live = ~col("is_deleted")
    update = struct(
        *CHANGE_ORDER,
        is_live.alias("is_live"),
        when(is_live, col("status")).alias("status"),
    )
    return union_by_name(
        vocabulary.map_status(feed).select(
            col(system.id).alias("user_id"), "changed_at", update.alias(system.name)
        )
        for system, feed in feeds.items()
    )


def get_latest_updates(updates: DataFrame, *group_keys: str | Column) -> DataFrame:
    """Return each system's latest update per user and ``group_keys``.

    ``updates`` comes from :func:`extract_status_updates`. Supports streaming DataFrames.
    """
    return updates.groupBy("user_id", *group_keys).agg(
        *(F.max(side).alias(side) for side in _SIDES)
    )


def agreement_state(internal: Column, billing: Column) -> Column:
    """Classify two status updates as one of :data:`AGREEMENT_STATES`, or null if neither is live."""
    has_internal = is_true(internal["is_live"])
    has_billing = is_true(billing["is_live"])
    return first_matching_label(
        {
            "status_mismatch": _statuses_differ(internal, billing),
            "matched": has_internal & has_billing,
            "missing_in_billing": has_internal,
            "missing_in_internal": has_billing,
        }
    )


def build_version_history(export: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of internal subscriptions, ignoring no-op updates."""
    has_id = col("user_id").isNotNull()
    is_live = ~col("is_deleted")
    # All deletes map to the same state, regardless of their other column values.
    state = struct(
        is_live.alias("is_live"),
        *(when(is_live, col(column)).alias(column) for column in STATE_COLUMNS),
    ).alias("state")
    baseline = deduplicate_internal(export.filter(has_id)).withColumn(
        "is_deleted", lit(False)
    )
    changes = feed.filter(has_id).select("user_id", *CHANGE_ORDER, state).distinct()
    records = materialize(union_by_name([changes, baseline.select("user_id", state)]))

    window = SplitWindow(records, ["user_id"], CHANGE_ORDER)
    state_changes = (
        window.scan(records, prior=previous_non_null("state"))
        .filter(~col("state").eqNullSafe(col("prior")))
        .withColumn("live_versions", col("state.is_live").cast("int"))
    )
    intervals = window.scan(
        state_changes,
        valid_to=next_non_null("changed_at"),
        older=sum_before("live_versions"),
    )
    return intervals.filter(col("state.is_live")).select(
        "user_id",
        (col("older") + 1).alias("version"),
        *(f"state.{column}" for column in STATE_COLUMNS),
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def count_daily_agreement(
    users: DataFrame, feeds: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Count users in each agreement state at the end of every date with changes.

    ``users`` holds the reconciled exports. A user's state is evaluated only on dates when it may
    change, and the counts are running totals of those transitions.
    """
    updates = union_by_name(
        [extract_status_updates(feeds, vocabulary), _get_baseline_statuses(users)]
    )
    daily_updates = get_latest_updates(
        updates, col("changed_at").cast("date").alias("snapshot_date")
    )
    # Each id now has at most one row per date, regardless of how many changes it had.
    user_window = Window.partitionBy("user_id").orderBy("snapshot_date")
    cumulative_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = daily_updates.withColumns(
        {side: F.max(side).over(cumulative_window) for side in _SIDES}
    )
    state = when(col("user_id").isNotNull(), agreement_state(*map(col, _SIDES)))
    transitions = forward_filled.withColumn("state", state).withColumn(
        "prior", lag("state").over(user_window)
    )
    net_changes = transitions.groupBy("snapshot_date").agg(
        *(
            (count_if(col("state") == name) - count_if(col("prior") == name)).alias(
                name
            )
            for name in AGREEMENT_STATES
        )
    )
    # An unpartitioned window is safe here: there is one row per date, regardless of user count.
    date_window = Window.orderBy("snapshot_date")
    totals = net_changes.withColumns(
        {name: F.sum(name).over(date_window) for name in AGREEMENT_STATES}
    )
    return totals.filter(col("snapshot_date").isNotNull())


def find_mismatch_episodes(
    users: DataFrame,
    feeds: Mapping[System, DataFrame],
    vocabulary: Vocabulary,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Find each user's status mismatch intervals, excluding those resolved within the tolerance.

    ``users`` holds the reconciled exports. Mismatches already in them have a null ``started_at``.
    """
    updates = extract_status_updates(feeds, vocabulary).filter(
        col("user_id").isNotNull()
    )
    latest_updates = union_by_name(
        [get_latest_updates(updates, "changed_at"), _get_baseline_statuses(users)]
    )
    # Only the status field is needed from here on. A side with no update stays null.
    statuses = {side: col(side).dropFields(*CHANGE_ORDER, "is_live") for side in _SIDES}
    events = materialize(latest_updates.withColumns(statuses))
    window = SplitWindow(events, ["user_id"], ["changed_at"])
    forward_filled = window.scan(
        events,
        prior_internal=previous_non_null(INTERNAL.name),
        prior_billing=previous_non_null(BILLING.name),
    ).withColumns({side: coalesce(side, f"prior_{side}") for side in _SIDES})
    is_mismatch = _statuses_differ(*map(col, _SIDES))
    boundaries = forward_filled.filter(
        is_mismatch != _statuses_differ(col("prior_internal"), col("prior_billing"))
    )
    is_within_tolerance = is_true(
        col("ended_at") - col("changed_at") <= seconds(tolerance_seconds)
    )
    return (
        window.scan(boundaries, ended_at=next_non_null("changed_at"))
        .filter(is_mismatch & ~is_within_tolerance)
        .select(
            "user_id",
            col("changed_at").alias("started_at"),
            "ended_at",
            *(col(side)["status"].alias(f"{side}_status") for side in _SIDES),
        )
    )


def count_status_transitions(
    feeds: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Count occurrences and distinct users for each state transition in each feed."""
    state = when(col("is_deleted"), "DELETED").otherwise(
        coalesce("status", lit("UNKNOWN"))
    )
    changes = union_by_name(
        vocabulary.map_status(feed).select(
            lit(system.name).alias("source"),
            col(system.id).alias("user_id"),
            *CHANGE_ORDER,
            state.alias("to_state"),
        )
        for system, feed in feeds.items()
    )
    window = SplitWindow(changes, ["user_id", "source"], CHANGE_ORDER)
    valid_changes = changes.filter(col("user_id").isNotNull()).distinct()
    counts = (
        window.scan(valid_changes, from_state=previous_non_null("to_state"))
        .filter(col("from_state").isNotNull())
        .groupBy("source", "from_state", "to_state")
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("source", "from_state")
    )
    return counts.withColumn("share", col("transitions") / outgoing_total)


def find_payments_stuck_on_trial(
    staged_internal: DataFrame,
    feeds: Mapping[System, DataFrame],
    vocabulary: Vocabulary,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Find paid-plan payments where the app still showed a trial when the tolerance expired.

    Each payment is timestamped at its deadline and unioned with the user's app changes. A window
    scan then finds the status at that time and the next activation, which avoids a join.
    """
    is_active = ~col("is_deleted") & (col("status") == ACTIVE)
    baseline = staged_internal.select(
        "user_id", (col("status") == TRIAL).alias("on_trial")
    )
    app_changes = vocabulary.map_status(feeds[INTERNAL]).select(
        "user_id",
        "change_id",
        col("changed_at").alias("at"),
        lit(False).alias("is_payment"),
        is_true(~col("is_deleted") & (col("status") == TRIAL)).alias("on_trial"),
        when(is_active, col("changed_at")).alias("activated_at"),
    )
    payments = (
        vocabulary.map_plan(vocabulary.map_status(feeds[BILLING]))
        .filter(is_active & (col("plan") != TRIAL_PLAN))
        .select(
            col("customer_id").alias("user_id"),
            "change_id",
            (col("changed_at") + seconds(tolerance_seconds)).alias("at"),
            lit(True).alias("is_payment"),
            "plan",
            col("changed_at").alias("paid_at"),
        )
    )
    events = union_by_name(
        [union_by_name([app_changes, payments]).distinct(), baseline.filter("on_trial")]
    )
    events = materialize(events.filter(col("user_id").isNotNull()))
    window = SplitWindow(events, ["user_id"], ["at", "is_payment", "change_id"])
    return (
        window.scan(
            events,
            is_stuck=previous_non_null("on_trial"),
            promoted_at=next_non_null("activated_at"),
        )
        .filter(col("is_payment") & col("is_stuck"))
        .select("change_id", "user_id", "plan", "paid_at", "promoted_at")
    )


def get_provider_status_as_of(
    requests: DataFrame, export: DataFrame, feed: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """As-of join distinct (``change_id``, ``user_id``, ``as_of``) requests to billing records.

    Uses the customer's latest change at or before ``as_of``, falling back to their latest exported
    period. Requests and changes are unioned and scanned in time order to avoid a range join.
    """

    def build_record(change_id: Column, status: Column, received_at: Column) -> Column:
        schema = "struct<change_id: bigint, status: string, received_at: timestamp_ntz>"
        return struct(change_id, status, received_at).cast(schema).alias("record")

    status, null = col("status"), lit(None)
    baseline = deduplicate_billing(standardize_billing(export, vocabulary))
    changes = vocabulary.map_status(feed.filter(col(BILLING.id).isNotNull())).select(
        col(BILLING.id).alias("user_id"),
        col("changed_at").alias("as_of"),
        lit(False).alias("is_request"),
        "change_id",
        build_record(
            col("change_id"), when(~col("is_deleted"), status), col("received_at")
        ),
    )
    events = materialize(
        union_by_name(
            [
                changes.distinct(),
                requests.withColumn("is_request", lit(True)),
                baseline.select("user_id", build_record(null, status, null)),
            ]
        )
    )
    window = SplitWindow(events, ["user_id"], ["as_of", "is_request", "change_id"])
    resolved_requests = window.scan(
        events, in_force=previous_non_null("record")
    ).filter("is_request")
    return resolved_requests.select(
        *requests.columns,
        col("in_force.change_id").alias("billing_change_id"),
        col("in_force.status").alias("billing_status"),
        (col("in_force.received_at") <= col("as_of")).alias("delivered"),
    )


def _get_baseline_statuses(users: DataFrame) -> DataFrame:
    """Convert the reconciled exports to status updates with null timestamps, so they sort first."""
    updates = [
        struct(
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(None).cast("bigint").alias("change_id"),
            col(f"in_{side}").alias("is_live"),
            col(f"{side}_status").alias("status"),
        ).alias(side)
        for side in _SIDES
    ]
    return users.select("user_id", *updates)


def _statuses_differ(internal: Column, billing: Column) -> Column:
    return is_true(internal["status"] != billing["status"])
