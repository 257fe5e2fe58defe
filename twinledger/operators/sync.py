"""Sync health checks between the systems: arrival gaps, unmatched payments and double writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lag,
    least,
    lit,
    struct,
    when,
)

from twinledger.functions.columns import is_true
from twinledger.functions.times import micros_between, seconds, time_bucket
from twinledger.model import (
    ACTIVE,
    BILLING,
    DOUBLE_WRITE_SECONDS,
    STATE_COLUMNS,
    TOLERANCE_SECONDS,
    System,
)
from twinledger.operators.frames import union_by_name
from twinledger.operators.ordered import (
    SplitWindow,
    next_non_null,
    max_before,
    sum_before,
)
from twinledger.operators.skew import broadcast_if_small
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

# The columns that must match for two writes to count as a double write.
RECORD_COLUMNS = ("user_id", *STATE_COLUMNS)


def find_arrival_gaps(
    feed: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Return the gaps between a feed's consecutive arrivals that exceed the tolerance.

    Such a gap cannot fit inside a time bucket as wide as the tolerance, so only the first and last
    arrival of each bucket need to be sorted.
    """
    buckets = feed.groupBy(
        time_bucket(col("received_at"), tolerance_seconds).alias("cell")
    ).agg(
        F.min("received_at").alias("silent_until"),
        F.max("received_at").alias("last_arrival"),
    )
    gaps = buckets.select(
        lag("last_arrival").over(Window.orderBy("cell")).alias("silent_from"),
        "silent_until",
    )
    return gaps.filter(
        col("silent_until") - col("silent_from") > seconds(tolerance_seconds)
    )


def join_arrival_gaps(
    rows: DataFrame, time_column: str, spans: DataFrame, how: str
) -> DataFrame:
    """Join each row to the gap from :func:`find_arrival_gaps` that strictly contains its time.

    Each gap is exploded only into the dates that it overlaps and that occur in ``rows``, so one
    outlier arrival in the far future does not generate millions of dates.
    """
    start_date, end_date = (
        col(bound).cast("date") for bound in ("silent_from", "silent_until")
    )
    exploded_gaps = (
        spans.withColumn(
            "days", rows.agg(collect_set(col(time_column).cast("date"))).scalar()
        )
        .withColumn(
            "silent_day",
            explode(F.filter("days", lambda day: day.between(start_date, end_date))),
        )
        .drop("days")
    )
    gaps_by_day = broadcast_if_small(materialize(exploded_gaps))
    is_within_gap = (
        (col(time_column).cast("date") == col("silent_day"))
        & (col(time_column) > col("silent_from"))
        & (col(time_column) < col("silent_until"))
    )
    return rows.join(gaps_by_day, is_within_gap, how).drop("silent_day")


def detect_provider_outages(
    feeds: Mapping[System, DataFrame], tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find billing feed gaps during which the app had changes, and count the delayed changes."""
    changes = union_by_name(
        feed.select(
            lit(system == BILLING).alias("is_billing"),
            "change_id",
            "changed_at",
            col(system.id).alias("user_id"),
        )
        for system, feed in feeds.items()
    )
    is_billing = col("is_billing")
    return (
        join_arrival_gaps(
            changes,
            "changed_at",
            find_arrival_gaps(feeds[BILLING], tolerance_seconds),
            "inner",
        )
        .distinct()
        .groupBy("silent_from", "silent_until")
        .agg(
            count_if(~is_billing).alias("app_changes"),
            count_if(is_billing).alias("delayed_billing_changes"),
            count_distinct(when(is_billing, col("user_id"))).alias("delayed_customers"),
        )
        .filter(col("app_changes") > 0)
    )


def active_events(
    feeds: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Return payments and activations: each feed's changes with active status. Works on streams."""
    events = union_by_name(
        vocabulary.map_status(feed)
        .filter(~col("is_deleted") & (col("status") == ACTIVE))
        .select(
            lit(system == BILLING).alias("is_payment"),
            "change_id",
            col(system.id).alias("user_id"),
            "changed_at",
        )
        for system, feed in feeds.items()
    )
    return events.filter(col("user_id").isNotNull())


def match_activations(
    events: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Match each payment in deduplicated :func:`active_events` to its user's nearest activation.

    Ties go to the earlier activation, then to the smaller change id. A payment with no activation
    within the tolerance is flagged as ``breached``.
    """
    is_payment = col("is_payment")
    paid_at = col("changed_at")
    # With the id negated, the greatest earlier activation is the latest one with the smallest id.
    tagged_events = events.withColumn(
        "activation",
        when(
            ~is_payment,
            struct("changed_at", bitwise_not("change_id").alias("negated_id")),
        ),
    )
    window = SplitWindow(events, ["user_id"], ["changed_at", "is_payment", "change_id"])
    payments = window.scan(
        tagged_events,
        before=max_before("activation"),
        after=next_non_null("activation"),
    ).filter(is_payment)

    def build_candidate(activation: Column) -> Column:
        gap = F.abs(activation["changed_at"] - paid_at)
        candidate = struct(gap.alias("gap"), activation.alias("activation"))
        return when(gap <= seconds(tolerance_seconds), candidate)

    nearest = least(build_candidate(col("before")), build_candidate(col("after")))[
        "activation"
    ]
    return payments.select(
        "change_id",
        "user_id",
        paid_at.alias("paid_at"),
        bitwise_not(nearest["negated_id"]).alias("activation_change_id"),
        micros_between(paid_at, nearest["changed_at"]).alias("delay_us"),
        nearest.isNull().alias("breached"),
    )


def to_single_write_runs(changes: DataFrame) -> DataFrame:
    """Convert each of the app's distinct, non-deleted changes to a run of one write."""
    return changes.select(
        col("change_id").alias("first_change_id"),
        *RECORD_COLUMNS,
        col("changed_at").alias("first_at"),
        col("changed_at").alias("last_at"),
        lit(1).cast("bigint").alias("writes"),
    )


def merge_runs(runs: DataFrame, gap_seconds: int = DOUBLE_WRITE_SECONDS) -> DataFrame:
    """Sessionize writes: merge a record's runs that overlap or are at most ``gap_seconds`` apart.

    The result is also a set of runs, so later writes can be merged into it in any order.
    """
    window = SplitWindow(runs, RECORD_COLUMNS, ["first_at", "first_change_id"])
    continues_run = is_true(col("first_at") - col("reached") <= seconds(gap_seconds))
    flagged_runs = window.scan(runs, reached=max_before("last_at")).withColumn(
        "opens", (~continues_run).cast("int")
    )
    return (
        window.scan(flagged_runs, opened=sum_before("opens"))
        .groupBy(*RECORD_COLUMNS, (col("opened") + col("opens")).alias("run"))
        .agg(
            F.min("first_change_id").alias("first_change_id"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("writes").alias("writes"),
        )
        .drop("run")
    )
