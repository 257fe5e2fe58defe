"""End-to-end CLI tests, from loading CSV files to querying the warehouse."""

import json
import re

import pytest

from tests.support import APP_HEADER, BILLING_HEADER, failing_write, write_files
from twinledger.cli import EXIT_BAD_INPUT, EXIT_CHECKS_FAILED, main
from twinledger.jobs import discover_jobs
from twinledger.plans import layers
from twinledger.plans.full_run import STEPS, FullRun
from twinledger.sources.database import Warehouse

SHEETS = {
    "internal_subscriptions.csv": (
        f"{APP_HEADER}\n"
        "A1,PRO_ANNUAL,trial,2024-03-10,,2024-03-10 10:00:00\n"
        "A2,PRO_ANNUAL,active,2024-03-10,,2024-03-10 10:00:00\n"
    ),
    "billing_subscriptions.csv": (
        f"{BILLING_HEADER}\nA1,Pro Annual,active,2024-03-10 09:00:00,2025-03-10 09:00:00,\n"
    ),
}


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), SHEETS)


@pytest.fixture(scope="module")
def built(spark, export_dir, tmp_path_factory):
    """Return a warehouse built by a run that failed while writing user issues and was resumed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    with failing_write(layers.USER_ISSUES_CSV):
        main(["run", export_dir, warehouse.path])
    assert warehouse.core.tables() == [layers.RECONCILED]
    assert (
        main(
            ["run", export_dir, warehouse.path, "--output", f"{warehouse.path}/report"]
        )
        == 0
    )
    return warehouse


def test_resumed_run_skips_completed_steps(spark, built):
    assert built.raw.superseded_locations("internal_subscriptions") == []
    assert built.core.superseded_locations(layers.RECONCILED) == []
    report = {
        row.name: row.value
        for row in spark.read.parquet(f"{built.path}/report").collect()
    }
    assert report == {
        "internal_subscriptions": 2,
        "billing_subscriptions": 1,
        "failed_checks": 2,
        "stage_internal_subscriptions": 2,
        "stage_billing_subscriptions": 1,
        "check_subscriber_existence": 1,
        "check_status_agreement": 1,
        "check_activation_timing": 1,
        "reconcile_subscriptions": 2,
        "categorize_user_issues": 10,
        "missing_in_billing": 1,
        "status_mismatch": 1,
        "timestamp_difference": 1,
        "null_values_in_internal": 2,
        "null_values_in_billing": 1,
        "plan_values_misaligned": 2,
        "status_values_misaligned": 2,
    }


def test_resumes_only_incomplete_runs_with_same_settings(warehouse, monkeypatch):
    executed_steps, failing_steps = [], set()

    def make_step_stub(step):
        def run(self, transaction):
            if step in failing_steps:
                raise OSError(step)
            executed_steps.append(step)

        return run

    def run_pipeline(export_dir="exports", fail_at=None, restart=False):
        executed_steps.clear()
        failing_steps.clear()
        failing_steps.add(fail_at)
        try:
            FullRun(warehouse, export_dir).run(restart)
        except OSError:
            assert fail_at
        return list(executed_steps)

    for step in STEPS:
        monkeypatch.setattr(FullRun, f"_{step}", make_step_stub(step))
    monkeypatch.setattr(FullRun, "report", lambda self: None)
    initial_steps = list(STEPS)[:3]
    remaining_steps = list(STEPS)[3:]
    assert run_pipeline(fail_at="staging") == initial_steps
    assert run_pipeline() == remaining_steps
    assert run_pipeline(fail_at="staging") == initial_steps
    assert run_pipeline(fail_at="staging", restart=True) == initial_steps
    assert run_pipeline("other exports") == initial_steps + remaining_steps


def test_corrected_file_is_loaded_without_restart(tmp_path, warehouse):
    name = "billing_subscriptions.csv"
    invalid_csv = SHEETS[name].replace("2024-03-10", "soon")
    input_dir = write_files(tmp_path / "in", SHEETS | {name: invalid_csv})
    assert main(["run", input_dir, warehouse.path, "--strict"]) == EXIT_BAD_INPUT
    write_files(tmp_path / "in", {name: SHEETS[name]})
    assert main(["run", input_dir, warehouse.path, "--strict"]) == 0


def test_appended_sheet_can_be_listed_queried_and_checked(tmp_path, warehouse, capsys):
    content = 'customer_id,reason\nA,"two\nlines"\nA,\n'
    input_dir = write_files(tmp_path / "in", {"Refunds.csv": content})
    for command in ("append", "replace"):
        assert main([command, input_dir, warehouse.path, "--multiline"]) == 0
    assert main(["tables", warehouse.path]) == 0
    assert re.search(r"sheets_refunds *\|2 *\|1 ", capsys.readouterr().out)
    statement = "SELECT max(length(reason)) * 1001 FROM sheets_refunds"
    assert main(["sql", warehouse.path, statement]) == 0
    assert "9009" in capsys.readouterr().out

    rules = {"customer_id": {"not_null": {}, "unique": {}}, "amount": {"not_null": {}}}
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        json.dumps({"refunds": rules, "gone": {"id": {"unique": {}}}})
    )
    assert (
        main(["check-raw", warehouse.path, "--checks", str(checks_path)])
        == EXIT_CHECKS_FAILED
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "FAIL gone id unique: no such table or column",
        "FAIL refunds amount not_null: no such table or column",
        "FAIL refunds customer_id unique: 1",
        "PASS refunds customer_id not_null",
    ]


def test_runs_single_step(export_dir, built):
    assert main(["run", export_dir, built.path, "--step", "staging"]) == 0
    assert len(built.staging.superseded_locations("billing_subscriptions")) == 1
    write_time_col = "dw_source_write_timestamp_myt"
    raw_df, staged_df = (
        layer.read("billing_subscriptions") for layer in (built.raw, built.staging)
    )
    assert staged_df.first()[write_time_col] == raw_df.first()[write_time_col]


def test_run_preserves_existing_lookups(spark, export_dir, warehouse):
    custom_df = spark.createDataFrame(
        [("Team", "TEAM")], "billing_plan string, internal_plan string"
    )
    FullRun(warehouse, export_dir).run_step("lookups")
    warehouse.lookups.replace("plan_mapping", custom_df)
    FullRun(warehouse, export_dir).run_step("lookups")
    assert warehouse.lookups.read("plan_mapping").collect() == custom_df.collect()


def test_checks_set_exit_code(built, tmp_path, capsys):
    assert main(["check-raw", built.path]) == EXIT_CHECKS_FAILED
    results = capsys.readouterr().out.splitlines()
    assert (
        len(results) == 24
        and "FAIL internal_subscriptions end_date not_null: 2" in results
    )
    assert main(["check-staged", built.path]) == EXIT_CHECKS_FAILED
    assert "FAIL check_status_agreement: 1" in capsys.readouterr().out

    def run_checks(rules):
        checks_path = tmp_path / "checks.json"
        checks_path.write_text(json.dumps({"internal_subscriptions": rules}))
        return main(["check-raw", built.path, "--checks", str(checks_path)])

    assert run_checks({"user_id": {"unique": {}}, "end_date": {"readable": {}}}) == 0
    assert (
        run_checks({"user_id": {"length": {"shortest": 3, "longest": 5}}})
        == EXIT_CHECKS_FAILED
    )
    assert run_checks({"user_id": {"pretty": {}}}) == EXIT_BAD_INPUT


def test_load_commands_report_row_counts(export_dir, warehouse, capsys):
    for command in ("ingest", "append"):
        assert (
            main([command, export_dir, warehouse.path, "--modified-by", "analyst"]) == 0
        )
        row_counts = json.loads(capsys.readouterr().out)
        assert row_counts == {"internal_subscriptions": 2, "billing_subscriptions": 1}
    for database in (warehouse.raw, warehouse.database("sheets")):
        assert (
            database.read("billing_subscriptions").first().dw_modified_by == "analyst"
        )
    assert (
        main(["lookups", warehouse.path]) == 0 and len(warehouse.lookups.tables()) == 3
    )
    assert main(["ingest", f"{export_dir}/nowhere", warehouse.path]) == EXIT_BAD_INPUT


def test_job_and_sql_commands_run_against_warehouse(built, capsys):
    assert (
        main(["job", "activation_breakdown", built.path, "--tolerance-seconds", "0"])
        == 0
    )
    assert "late_activation" in capsys.readouterr().out
    statement = "SELECT max(mismatched_status) FROM core_reconciled_subscriptions"
    assert main(["sql", built.path, statement]) == 0
    assert "TRIAL_ACTIVE" in capsys.readouterr().out
    assert (
        main(["job", "activation_breakdown", built.path, "--every", "1 minute"])
        == EXIT_BAD_INPUT
    )
    assert main(["job", "unheard_of", built.path]) == EXIT_BAD_INPUT


def test_register_creates_and_refreshes_catalog_views(spark, built, warehouse, capsys):
    assert main(["register", built.path, "shop"]) == 0
    assert "shop_raw.rejected_lines" in capsys.readouterr().out.split()
    assert spark.table("shop_core.user_issues").count() == 10
    for batch_df in (
        spark.range(1),
        spark.range(1, 2).selectExpr("id", "'web' AS channel"),
    ):
        with warehouse.raw.transaction() as transaction:
            transaction.append("visits", batch_df)
        assert main(["register", warehouse.path, "shop"]) == 0
    assert sorted(spark.table("shop_raw.visits").collect()) == [(0, None), (1, "web")]


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
