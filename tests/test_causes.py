"""Test that each discrepancy is attributed to its injected root cause."""

from tests.support import (
    app_row,
    assert_same_rows,
    billing_row,
    change,
    run_sql,
    write_tables,
)
from twinledger.definitions import Definitions
from twinledger.plans.history import root_cause_attribution

HOUR = 3600
CAUSES = {"provider_outage", "sync_delay", "lost_update", "double_write"}
DISCREPANCIES = {
    "missing_in_billing": "missing_in_billing",
    "missing_in_internal": "missing_in_internal",
    "duplicate_internal_record": "duplicate_internal_record",
    "status_mismatch": "internal_status <> billing_status",
    "plan_mismatch": "internal_plan <> billing_plan",
    "late_activation": "activation_timeliness = 'late_activation' AND end_date = '9999-12-31'",
}


def get_discrepancies(data_dir, users_sql):
    query = f"WITH users AS ({users_sql}) " + " UNION ALL ".join(
        f"SELECT user_id, '{kind}' FROM users WHERE {predicate}"
        for kind, predicate in DISCREPANCIES.items()
    )
    return set(run_sql(data_dir, query)[1])


def test_identifies_injected_root_causes(spark, tmp_path):
    outage_users = [f"S{i}" for i in range(10)]
    baseline_users = [f"H{i}" for i in range(200)]
    baseline_users += ["twin", "grown", "rival", "silent", "dropped", "fresh"]
    recent_timestamp = "2025-07-09 10:00:00"
    app_rows = [
        *map(app_row, baseline_users),
        app_row("twin", last_updated="2024-03-10 10:00:03"),
        app_row("grown", last_updated="2024-01-01 10:00:00"),
        app_row("rival", status="trial"),
        app_row("slow", last_updated="2024-03-10 15:00:00"),
        app_row("drifted", plan="TRIAL"),
        app_row("forgotten", status="trial"),
        app_row("lagging", status="trial", last_updated=recent_timestamp),
        app_row("TYPO"),
        app_row("K7Q2M", last_updated="2024-05-05 10:00:00"),
        *(app_row(user, last_updated="2024-05-05 10:00:00") for user in outage_users),
    ]
    billing_rows = [
        *map(
            billing_row, [*baseline_users, "slow", "drifted", "forgotten", "cus_typo"]
        ),
        billing_row("K7Q2N", current_period_start="2024-05-05 09:00:00"),
        billing_row("lagging", current_period_start=recent_timestamp),
    ]
    # The provider emits a change every hour, except during an outage in hours 4 through 8.
    heartbeat = {hour: billing_row("H0") for hour in range(20) if not 3 < hour < 9}
    app_changes = {
        1: app_row("forgotten"),
        2: app_row("lagging", last_updated=recent_timestamp),
        5: app_row("silent", status="trial"),
        6: app_row("drifted", plan="TRIAL"),
        12: app_row("dropped", status="trial"),
        18: app_row("fresh", status="trial"),
    }
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=app_rows,
        billing_subscriptions=billing_rows,
        internal_changes=[
            change(hour, row, at=hour * HOUR) for hour, row in app_changes.items()
        ],
        billing_changes=[
            change(hour, row, at=hour * HOUR) for hour, row in heartbeat.items()
        ],
    )
    duplicate = "duplicate_internal_record"
    status_mismatch = "status_mismatch"
    actual = root_cause_attribution(spark, data_dir).collect()
    unexplained_users = {row.user_id for row in actual if row.by_elimination}
    assert unexplained_users == {"dropped", "forgotten", "drifted"}
    assert_same_rows(
        (row[:4] for row in actual),
        [
            ("twin", duplicate, "double_write", "written_twice_within_seconds"),
            ("rival", duplicate, "double_write", "written_twice_within_seconds"),
            ("grown", duplicate, "double_write", "appended_instead_of_overwritten"),
            ("rival", status_mismatch, "double_write", "one_of_two_rival_writes_kept"),
            ("slow", "late_activation", "sync_delay", "recorded_by_both_but_apart"),
            ("lagging", status_mismatch, "sync_delay", "healed_soon_after_the_export"),
            (
                "fresh",
                status_mismatch,
                "sync_delay",
                "arrived_too_recently_to_have_synced",
            ),
            ("dropped", status_mismatch, "lost_update", "other_system_never_followed"),
            (
                "forgotten",
                status_mismatch,
                "lost_update",
                "healed_only_by_a_much_later_change",
            ),
            ("drifted", "plan_mismatch", "lost_update", "unhealed_since_the_export"),
            ("TYPO", "missing_in_billing", "lost_update", "filed_under_a_misspelt_id"),
            (
                "cus_typo",
                "missing_in_internal",
                "lost_update",
                "filed_under_a_misspelt_id",
            ),
            ("K7Q2M", "missing_in_billing", "lost_update", "filed_under_a_misspelt_id"),
            (
                "K7Q2N",
                "missing_in_internal",
                "lost_update",
                "filed_under_a_misspelt_id",
            ),
            (
                "silent",
                status_mismatch,
                "provider_outage",
                "changed_while_provider_was_silent",
            ),
            *(
                (
                    user,
                    "missing_in_billing",
                    "provider_outage",
                    "activated_on_an_outage_day",
                )
                for user in outage_users
            ),
        ],
    )


def test_every_discrepancy_has_exactly_one_root_cause(spark, hostile_dir, empty_dir):
    definitions = Definitions()
    for data_dir in (hostile_dir, empty_dir):
        before = get_discrepancies(data_dir, definitions.sql("compared_users"))
        after = get_discrepancies(
            data_dir, definitions.sql("after_changes", "compared_users")
        )
        actual = root_cause_attribution(spark, data_dir).collect()
        assert_same_rows(
            ((*row[:2], row.in_export, row.still_open) for row in actual),
            (
                (*discrepancy, discrepancy in before, discrepancy in after)
                for discrepancy in before | after
            ),
        )
        assert {row.root_cause for row in actual} <= CAUSES
