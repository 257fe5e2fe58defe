"""Test each rule's boundary conditions using synthetic subscribers and hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import (
    JULY,
    app_row,
    assert_same_rows,
    billing_row,
    collect_by_key,
    change,
    write_tables,
)
from twinledger.functions.stamps import SOURCE_WRITE_TIME
from twinledger.functions.times import timestamp_literal
from twinledger.model import SYSTEMS
from twinledger.operators import sync
from twinledger.operators.vocabulary import Lookup
from twinledger.plans import diagnosis, history, issues, layers, reconciliation
from twinledger.streaming import monitors

HOUR = 3600
MICROSECOND = 1e-6


def july_timestamp(seconds):
    return JULY + timedelta(seconds=seconds)


def test_new_versions_start_only_on_state_changes(spark, tmp_path):
    trial_row = app_row("A", status="trial")
    changes = [
        change(1, app_row("A", last_updated="2025-07-10"), at=10),
        *[change(2, trial_row, at=20)] * 2,
        change(3, app_row("A"), at=20),
        change(4, trial_row, at=30, deleted=True),
        change(5, app_row("A"), at=40),
        change(6, app_row("B"), at=50),
        change(7, app_row("B"), at=60, deleted=True),
        change(8, app_row(None)),
    ]
    data_dir = write_tables(
        tmp_path, internal_subscriptions=[app_row("A")], internal_changes=changes
    )
    result_df = history.subscription_history(spark, data_dir)
    assert_same_rows(
        result_df.drop("plan", "start_date", "end_date").collect(),
        [
            ("A", 1, "active", None, july_timestamp(20), False),
            ("A", 2, "trial", july_timestamp(20), july_timestamp(20), False),
            ("A", 3, "active", july_timestamp(20), july_timestamp(30), False),
            ("A", 4, "active", july_timestamp(40), None, True),
            ("B", 1, "active", july_timestamp(50), july_timestamp(60), False),
        ],
    )


def test_mismatch_episodes_must_exceed_tolerance_unless_unbounded(spark, tmp_path):
    users = ["brief", "long", "together", "shifting"]
    app_changes = [
        *(
            change(change_id, app_row(user, status="canceled"))
            for change_id, user in enumerate(users)
        ),
        change(5, app_row("brief"), at=2 * HOUR),
        change(6, app_row("long"), at=2 * HOUR + MICROSECOND),
        change(7, app_row("old", status="trial"), at=1, deleted=True),
    ]
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=[*map(app_row, users), app_row("old", status="trial")],
        billing_subscriptions=map(billing_row, [*users, "old"]),
        internal_changes=app_changes,
        billing_changes=[
            change(1, billing_row("together", status="canceled")),
            change(2, billing_row("shifting", status="past_due"), at=60),
        ],
    )
    assert_same_rows(
        history.status_mismatch_episodes(spark, data_dir).collect(),
        [
            (
                "long",
                july_timestamp(0),
                july_timestamp(2 * HOUR + MICROSECOND),
                "CANCELED",
                "ACTIVE",
            ),
            ("shifting", july_timestamp(0), None, "CANCELED", "ACTIVE"),
            ("old", None, july_timestamp(1), "TRIAL", "ACTIVE"),
        ],
    )


def test_trial_converted_at_deadline_is_not_stuck(spark, tmp_path):
    users = ["in time", "late", "never", "erased", "free"]
    payments = [
        change(change_id, billing_row(user)) for change_id, user in enumerate(users[:4])
    ]
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=[app_row(user, status="trial") for user in users],
        billing_changes=[
            *payments,
            *payments,
            change(9, billing_row("free", plan_name="Trial")),
        ],
        internal_changes=[
            change(1, app_row("in time"), at=2 * HOUR),
            change(2, app_row("late"), at=2 * HOUR + MICROSECOND),
            change(3, app_row("late"), at=3 * HOUR),
            change(4, app_row("never"), at=3 * HOUR, deleted=True),
            change(5, app_row("erased", status="trial"), at=5, deleted=True),
        ],
    )
    assert_same_rows(
        history.stuck_trial_payments(spark, data_dir).collect(),
        [
            (
                1,
                "late",
                "PRO_ANNUAL",
                july_timestamp(0),
                july_timestamp(2 * HOUR + MICROSECOND),
            ),
            (2, "never", "PRO_ANNUAL", july_timestamp(0), None),
        ],
    )


def test_outage_bounds_are_exclusive_and_far_future_arrival_generates_few_day_rows(
    spark, tmp_path, monkeypatch
):
    far_future = datetime(9000, 1, 1)
    captured_dfs = []
    original_broadcast = sync.broadcast_if_small
    monkeypatch.setattr(
        sync,
        "broadcast_if_small",
        lambda df: captured_dfs.append(df) or original_broadcast(df),
    )
    delayed = [(3, "A"), (3, "A"), (4, "A"), (5, None)]
    data_dir = write_tables(
        tmp_path,
        billing_changes=[
            change(1, billing_row("A"), at=0, lag=0),
            change(2, billing_row("A"), at=2 * HOUR, lag=0),
            *(
                change(change_id, billing_row(user), 3 * HOUR, 2 * HOUR)
                for change_id, user in delayed
            ),
            change(6, billing_row("B"), at=9 * HOUR, lag=0),
            change(7, billing_row("B"), at=-HOUR) | {"received_at": far_future},
        ],
        internal_changes=[
            change(hour, app_row("A"), hour * HOUR) for hour in (1, 2, 4, 4, 5, 9, 50)
        ],
    )
    assert_same_rows(
        history.provider_outage_windows(spark, data_dir).collect(),
        [
            (july_timestamp(2 * HOUR), july_timestamp(5 * HOUR), 1, 3, 1),
            (july_timestamp(9 * HOUR), far_future, 1, 0, 0),
        ],
    )
    assert captured_dfs[0].count() == 4


def test_status_as_of_uses_latest_change_at_or_before_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        billing_subscriptions=[billing_row("A", status="past_due"), billing_row(None)],
        billing_changes=[
            change(1, billing_row("A", status="canceled"), at=10),
            *[change(2, billing_row("A"), at=10, lag=5)] * 2,
            change(3, billing_row("A"), at=20, deleted=True),
            change(4, billing_row("A", status="paused"), at=30),
            change(5, billing_row(None)),
        ],
        internal_changes=[
            *(
                change(second, app_row("A"), second)
                for second in (9, 10, 10, 15, 25, 35)
            ),
            change(40, app_row(None), at=40),
            change(41, app_row("a"), at=41, deleted=True),
        ],
    )
    assert_same_rows(
        history.provider_status_as_of(spark, data_dir).drop("as_of").collect(),
        [
            (9, "A", None, "PAST_DUE", None),
            (10, "A", 2, "ACTIVE", False),
            (15, "A", 2, "ACTIVE", True),
            (25, "A", 3, None, True),
            (35, "A", 4, None, True),
            (40, None, None, None, None),
            (41, "a", None, None, None),
        ],
    )


def test_period_breaks_are_measured_from_max_previous_end(spark, tmp_path):
    periods = [
        ("2024-01-01", "2024-03-01"),
        ("2024-01-01T00:00:00", "2024-03-01 00:00:00"),
        ("2024-02-28", "2024-02-29"),
        ("2024-03-01 02:00:00", "2024-04-01"),
        ("2024-04-01 02:00:00.000001", "2024-05-01"),
        ("2024-07-01", "2024-07-01"),
        ("2024-08-01", "soon"),
    ]
    rows = [
        billing_row("A", current_period_start=start, current_period_end=end)
        for start, end in periods
    ]
    data_dir = write_tables(tmp_path, billing_subscriptions=rows)
    result_df = diagnosis.billing_period_breaks(spark, data_dir)
    assert_same_rows(
        result_df.select("covered_until", "break_us", "kind").collect(),
        [
            (datetime(2024, 3, 1), -48 * HOUR * 10**6, "overlap"),
            (datetime(2024, 4, 1), 2 * HOUR * 10**6 + 1, "gap"),
        ],
    )


def test_access_and_billing_date_ranges_include_start_and_exclude_end(spark, tmp_path):
    def build_period_row(user, start, end, canceled=None):
        return billing_row(
            user,
            current_period_start=start,
            current_period_end=end,
            canceled_at=canceled,
        )

    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=[
            app_row("A", start_date="2024-03-01", end_date="2024-03-04"),
            app_row("B", start_date="2025-06-30"),
            app_row("C", start_date="soon"),
            app_row(None),
        ],
        billing_subscriptions=[
            build_period_row("A", "2024-03-02 23:59:59", "2024-03-04"),
            build_period_row(
                "A", "2024-03-03", "2024-04-01", canceled="2024-03-05 12:00:00"
            ),
            build_period_row("C", "2024-03-01", None),
        ],
    )
    rows_by_day = collect_by_key(
        reconciliation.compare_daily_access_to_billing(spark, data_dir), "day"
    )
    assert len(rows_by_day) == 366 + 181
    assert {day: row[1:] for day, row in rows_by_day.items() if any(row[1:])} == {
        date(2024, 3, 1): (1, 0, 1, 0),
        date(2024, 3, 2): (1, 1, 0, 0),
        date(2024, 3, 3): (1, 1, 0, 0),
        date(2024, 3, 4): (0, 1, 0, 1),
        date(2025, 6, 30): (1, 0, 1, 0),
    }


def test_issues_are_classified_as_new_resolved_or_open_after_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=map(app_row, ["A", "A", None]),
        billing_subscriptions=[billing_row("gone", canceled_at="2024-04-01")],
        billing_changes=[
            change(1, billing_row("A", status="past_due")),
            change(2, billing_row("gone"), deleted=True),
        ],
    )
    unmatched_user_issues = [
        "timestamp_difference",
        "plan_values_misaligned",
        "status_values_misaligned",
    ]
    expected = {
        ("A", "resolved"): ["missing_in_billing", "timestamp_difference"],
        ("A", "open"): [
            "duplicate_in_internal",
            "null_values_in_internal",
            *unmatched_user_issues[1:],
        ],
        ("A", "new"): ["status_mismatch", "null_values_in_billing"],
        ("gone", "resolved"): ["missing_in_internal", *unmatched_user_issues],
    }
    result_df = issues.issue_changes_between_runs(spark, data_dir)
    assert_same_rows(
        result_df.select("user_id", "change", "dq_issue").collect(),
        [
            (*key, issue)
            for key, issue_names in expected.items()
            for issue in issue_names
        ],
    )


def test_each_change_is_counted_in_six_sliding_windows(spark, tmp_path):
    late_change = change(
        2,
        app_row(None),
        at=HOUR - MICROSECOND,
        lag=2 * HOUR + MICROSECOND,
        deleted=True,
    )
    changes = [
        change(1, app_row("A"), lag=2 * HOUR),
        late_change,
        late_change,
        change(3, app_row("A"), HOUR, -5),
    ]
    result_df = monitors.stream_late_arrivals(
        spark, write_tables(tmp_path, internal_changes=changes)
    )
    max_lag_us = 2 * HOUR * 10**6 + 1
    assert_same_rows(
        result_df.collect(),
        [
            ("internal", july_timestamp(-5 * HOUR), 2, 1, 0, max_lag_us),
            *(
                ("internal", july_timestamp(hour * HOUR), 3, 1, 1, max_lag_us)
                for hour in range(-4, 1)
            ),
            ("internal", july_timestamp(HOUR), 1, 0, 1, -5_000_000),
        ],
    )


def test_user_counts_are_consistent_across_reports(spark, tmp_path):
    # User count and app record overrides per cohort. All cohorts but the first are billed.
    cohorts = {
        "unbilled": (4, {}),
        "prompt": (9, {}),
        "on trial": (5, {"status": "trial"}),
        "early": (3, {"last_updated": "2024-03-10 08:30:00"}),
        "slow": (6, {"last_updated": "2024-03-10 15:00:00"}),
        "long before": (2, {"last_updated": "2024-03-01 09:00:00"}),
    }
    app_rows = [
        app_row(f"{name}{n}", **overrides)
        for name, (size, overrides) in cohorts.items()
        for n in range(size)
    ]
    billed_users = [*(row["user_id"] for row in app_rows[4:]), "locked out"]
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=app_rows,
        billing_subscriptions=map(billing_row, billed_users),
    )
    n_users, n_missing, n_mismatched = 30, 4 + 1, 5
    summary = collect_by_key(issues.dq_issue_summary(spark, data_dir), "dq_issue")
    legacy_issues = issues.legacy_user_issues(spark, data_dir).collect()
    reconciled = reconciliation.reconcile_one_row_per_user(spark, data_dir).collect()
    assert summary["status_mismatch"].user_count == n_mismatched
    assert (
        sum(row.dq_issue == "status_mismatch" for row in legacy_issues)
        == n_users - n_mismatched
    )
    assert summary["status_values_misaligned"].user_count == n_mismatched + n_missing
    assert summary["timestamp_difference"].user_count == n_users - (9 + 5)
    assert summary["plan_values_misaligned"].user_count == n_users
    assert sum(row.category == "p1" for row in legacy_issues) == 25 + 16 + n_missing
    timeliness = Counter(row.activation_timeliness for row in reconciled)
    assert timeliness == {
        "reasonable_timeline": 17,
        "late_activation": 8,
        "-": n_missing,
    }


def test_staging_preserves_write_time_and_counts_invalid_timestamps_in_superseded_rows(
    spark, tmp_path, warehouse
):
    app_rows = [
        app_row("A"),
        app_row("A", last_updated="10/03/2024", start_date="soon"),
    ]
    billing_rows = [
        billing_row("A", canceled_at="9999-12-31"),
        billing_row("A", canceled_at="never"),
    ]
    raw_dir = write_tables(
        tmp_path / "in",
        internal_subscriptions=app_rows,
        billing_subscriptions=billing_rows,
    )
    for table in (
        "plan_mapping",
        "status_mapping",
        *(system.export for system in SYSTEMS),
    ):
        raw_df = spark.read.parquet(f"{raw_dir}/{table}.parquet")
        timestamped_df = raw_df.withColumn(SOURCE_WRITE_TIME, timestamp_literal(JULY))
        timestamped_df.write.parquet(f"{tmp_path}/{table}.parquet")
    layers.reconcile_subscriptions(spark, str(tmp_path), warehouse.path)
    for system, n_invalid in zip(SYSTEMS, (2, 1), strict=True):
        assert warehouse.staging.read(system.export).first()[SOURCE_WRITE_TIME] == JULY
        assert (
            warehouse.staging.progress(system.export)["unreadable_times"] == n_invalid
        )


@pytest.mark.parametrize("size", [100, 101])
def test_lookup_rejects_duplicate_keys_at_any_size(spark, size):
    lookup_df = spark.range(size).select(
        (col("id") % (size - 1)).cast("string").alias("key")
    )
    with pytest.raises(ValueError, match="'0' more than once"):
        Lookup(lookup_df, "key", "key").translate(lookup_df, "key", "value")
