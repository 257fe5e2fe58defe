"""Tests for staging, reconciliation and issue rules, using one subscriber per scenario."""

from datetime import datetime, timedelta, timezone
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from tests.support import app_row, billing_row, collect_by_key, write_tables
from twinledger.model import (
    INVERTED_STATUS_POLICY,
    OUTSIDE_TOLERANCE_POLICY,
    TimingRule,
)
from twinledger.operators.issue_reports import summarize
from twinledger.plans import issues, layers, timing
from twinledger.sources.database import Warehouse

APP_ROWS = [
    app_row("prompt"),
    app_row("on the border", last_updated="2024-03-10 11:00:00"),
    app_row("past the border", last_updated="2024-03-10 11:00:00.5"),
    app_row("early", last_updated="2024-03-10 08:59:59"),
    app_row("very early", last_updated="2024-03-10 05:00:00"),
    app_row("over utc midnight", last_updated="2024-03-10 08:30:00"),
    app_row("over local midnight", last_updated="2024-03-11 00:30:00"),
    app_row(
        "ended",
        status="canceled",
        end_date="2024-04-10",
        last_updated="2024-04-10 12:00:00",
    ),
    app_row("still on trial", status="trial"),
    app_row("app only"),
    app_row("rewritten", status="trial", last_updated="2024-03-10 09:00:00"),
    app_row("rewritten"),
    app_row("undated", status="trial", last_updated=None),
    app_row("undated"),
    app_row("unreadable", last_updated="2024-02-30"),
    app_row("unmapped", status="paused", plan=None),
    app_row("two periods"),
    app_row(None),
    app_row(None, status="trial"),
]
PAID_AT = {
    "over utc midnight": "2024-03-10 07:30:00",
    "over local midnight": "2024-03-10 23:30:00",
    "ended": "2024-03-10 00:00:00",
}
BILLING_ROWS = [
    *(
        billing_row(user, current_period_start=paid_at)
        for user, paid_at in PAID_AT.items()
    ),
    *map(billing_row, {row["user_id"] for row in APP_ROWS} - {"app only", *PAID_AT}),
    billing_row(
        "two periods", current_period_start="2025-03-10 09:00:00", status="past_due"
    ),
    billing_row("billing only"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    cases_dir = tmp_path_factory.mktemp("cases")
    return write_tables(
        cases_dir, internal_subscriptions=APP_ROWS, billing_subscriptions=BILLING_ROWS
    )


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    layers.categorize_user_issues(spark, data_dir, warehouse.path)
    return warehouse


@pytest.fixture(scope="module")
def rows_of(built):
    rows = built.core.read(layers.RECONCILED).collect()
    return lambda user: [row for row in rows if row.user_id == user]


@pytest.fixture(scope="module")
def issues_of(built):
    rows = built.core.read(layers.USER_ISSUES).collect()
    return lambda user: {row.dq_issue for row in rows if row.user_id == user}


@pytest.mark.parametrize(
    ("user", "seconds", "speed", "timeliness"),
    [
        ("prompt", 3600, "same_day_activate", "reasonable_timeline"),
        ("on the border", 7200, "same_day_activate", "reasonable_timeline"),
        ("past the border", 7200.5, "same_day_activate", "late_activation"),
        ("early", -1, "late_payment", "reasonable_timeline"),
        ("very early", -14400, "late_payment", "late_activation"),
        ("over utc midnight", 3600, "cross_day_activate", "reasonable_timeline"),
        ("over local midnight", 3600, "same_day_activate", "reasonable_timeline"),
        ("ended", 0, "same_day_activate", "reasonable_timeline"),
        ("unreadable", 0, "-", "-"),
        ("app only", 0, "-", "-"),
    ],
)
def test_timing_labels(rows_of, user, seconds, speed, timeliness):
    (row,) = rows_of(user)
    assert (row.activation_speed, row.activation_timeliness) == (speed, timeliness)
    assert row.start_date_diff_us == seconds * 1_000_000
    assert row.start_date_diff == timedelta(seconds=seconds)


def test_tolerance_and_day_offset_are_configurable(spark, data_dir):
    rule = TimingRule(tolerance_seconds=3599, day_offset_hours=8)
    rows = {
        row.user_id: row
        for row in timing.compute_activation_timing(spark, data_dir, rule).collect()
    }
    assert rows["over utc midnight"].activation_speed == "same_day_activate"
    assert rows["over local midnight"].activation_speed == "cross_day_activate"
    assert rows["prompt"].activation_timeliness == "late_activation"


def test_unmatched_rows_are_flagged_and_filled_with_defaults(rows_of):
    (app_only,), (billing_only,) = rows_of("app only"), rows_of("billing only")
    assert app_only.missing_in_billing and not app_only.missing_in_internal
    assert (app_only.billing_status, app_only.billing_canceled_at_timestamp) == (
        "-",
        datetime.min,
    )
    assert billing_only.missing_in_internal and not billing_only.missing_in_billing
    assert (billing_only.plan, billing_only.internal_end_date) == (
        "PRO_ANNUAL",
        "0001-01-01",
    )
    assert billing_only.billing_canceled_at_timestamp == datetime(9999, 12, 30, 16)


def test_deduplication_keeps_latest_app_row_with_null_timestamps_first(rows_of):
    (latest_row,), (null_timestamp_row,) = rows_of("rewritten"), rows_of("undated")
    assert (
        latest_row.duplicate_internal_record and latest_row.internal_status == "ACTIVE"
    )
    assert (
        null_timestamp_row.duplicate_internal_record
        and null_timestamp_row.mismatched_status == "TRIAL_ACTIVE"
    )


def test_each_billing_row_is_reconciled_independently(rows_of):
    rows = rows_of("two periods")
    assert sorted((row.mismatched_status, row.activation_speed) for row in rows) == [
        ("-", "same_day_activate"),
        ("ACTIVE_PAST_DUE", "late_payment"),
    ]
    assert all(row.duplicate_billing_record for row in rows)


def test_null_ids_never_match_and_are_not_flagged_missing_or_duplicate(rows_of):
    rows = rows_of(None)
    assert sorted(row.billing_status for row in rows) == ["-", "ACTIVE"]
    for row in rows:
        assert not (row.missing_in_billing or row.missing_in_internal)
        assert not (row.duplicate_internal_record or row.duplicate_billing_record)


def test_detects_each_issue_type(issues_of):
    baseline = {
        "null_values_in_internal",
        "null_values_in_billing",
        "plan_values_misaligned",
    }
    assert issues_of("prompt") == baseline
    assert issues_of("early") == baseline | {"timestamp_difference"}
    assert issues_of("rewritten") == baseline | {"duplicate_in_internal"}
    assert issues_of("still on trial") == baseline | {
        "status_mismatch",
        "status_values_misaligned",
    }
    assert issues_of("unmapped") == baseline ^ {
        "plan_values_misaligned",
        "status_values_misaligned",
    }
    assert issues_of(None) == baseline | {
        "timestamp_difference",
        "status_values_misaligned",
    }
    assert {"missing_in_billing", "timestamp_difference"} <= issues_of("app only")
    assert {"duplicate_in_billing", "status_mismatch"} <= issues_of("two periods")


@pytest.mark.parametrize("policy", [INVERTED_STATUS_POLICY, OUTSIDE_TOLERANCE_POLICY])
def test_direct_summary_matches_stored_layers(spark, hostile_dir, policy):
    settings = {"policy": policy, "timing": TimingRule(3600, day_offset_hours=8)}
    stored_df = summarize(layers.categorize_user_issues(spark, hostile_dir, **settings))
    direct_df = issues.dq_issue_summary(spark, hostile_dir, **settings)
    assert collect_by_key(direct_df, "dq_issue") == collect_by_key(
        stored_df, "dq_issue"
    )


def test_audit_columns_are_populated(spark, built):
    rows = built.core.read(layers.RECONCILED).collect()
    current_user = spark.sql("SELECT current_user()").first()[0]
    now = datetime.now(timezone(timedelta(hours=8))).replace(tzinfo=None)
    assert len({UUID(row.dw_id) for row in rows}) == len(rows)
    for row in rows:
        assert (row.dw_modified_by, row.dw_source_id) == (current_user, row.user_id)
        assert timedelta(0) < now - row.dw_write_timestamp_myt < timedelta(hours=1)
        assert (
            row.dw_snapshot_date
            == (row.dw_write_timestamp_myt - timedelta(hours=8)).date()
        )


def test_output_files_are_sorted_by_user_id(built):
    tables = [built.staging.read(name) for name in built.staging.tables()]
    tables += [built.core.read(layers.RECONCILED), built.core.read(layers.USER_ISSUES)]
    for file in (file for table in tables for file in table.inputFiles()):
        user_ids = [user or "" for user in pq.read_table(file)["user_id"].to_pylist()]
        assert user_ids == sorted(user_ids)


def test_csv_export_matches_issues_table(built):
    table_df, csv_df = (
        built.core.read(name) for name in (layers.USER_ISSUES, layers.USER_ISSUES_CSV)
    )
    assert set(csv_df.collect()) == set(table_df.collect())


def test_unparseable_timestamps_are_counted_or_raise_in_strict_mode(
    spark, data_dir, built, warehouse
):
    assert built.staging.progress("internal_subscriptions")["unreadable_times"] == 1
    with pytest.raises(ValueError, match="1 unreadable"):
        layers.stage_internal_subscriptions(
            spark, data_dir, warehouse.path, strict=True
        )
    assert warehouse.staging.tables() == []
