"""Tests that incremental and streaming results are independent of input batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests.hostile import generate_adversarial_tables
from tests.support import (
    append_rows,
    app_row,
    assert_matches_sql,
    assert_same_rows,
    billing_row,
    collect_by_key,
    change,
    failing_commit,
    write_tables,
)
from twinledger.definitions import Definitions
from twinledger.jobs import discover_jobs
from twinledger.operators import sketches
from twinledger.plans import incremental
from twinledger.sources import keyed
from twinledger.streaming import alerts, loading, state
from twinledger.streaming.runner import Pace

DEFINITIONS = Definitions()
STREAMING_JOBS = [
    job for name, job in discover_jobs().items() if name.startswith("stream_")
]
INCREMENTAL_JOBS = [
    incremental.upsert_delete_insert,
    incremental.append_new_columns,
    incremental.merge_internal_changes,
    incremental.incremental_reconciliation,
]
INCREMENTAL_TABLES = ("internal_changes", "billing_changes", "export_lines")


def write_in_two_batches(data_dir):
    """Write a random half of the incremental rows; return the path and a callback to add the rest."""
    tables = generate_adversarial_tables(seed=1)
    for table in INCREMENTAL_TABLES:
        Random(0).shuffle(tables[table])

    def append_second_batch():
        for table in INCREMENTAL_TABLES:
            append_rows(data_dir, table, tables[table][1::2])

    first_batch = {table: tables[table][::2] for table in INCREMENTAL_TABLES}
    return write_tables(data_dir, **tables | first_batch), append_second_batch


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("job", INCREMENTAL_JOBS, ids=lambda job: job.__name__)
def test_batch_job_ingests_late_rows_and_recovers_from_failure(
    spark, tmp_path, warehouse, job
):
    data_dir, append_second_batch = write_in_two_batches(tmp_path / "data")
    with failing_commit(after=1 if job is incremental.append_new_columns else 2):
        job(spark, data_dir, warehouse.path)
    append_second_batch()
    job(spark, data_dir, warehouse.path)
    rerun_df = job(spark, data_dir, warehouse.path)
    assert_matches_sql(rerun_df, data_dir, DEFINITIONS.sql(job.__name__))


def test_writes_only_changed_users_without_reprocessing_months(
    spark, tmp_path, warehouse
):
    users = [f"U{i}" for i in range(50)]
    data_dir = write_tables(
        tmp_path / "data",
        internal_subscriptions=map(app_row, users),
        billing_subscriptions=map(billing_row, users),
        billing_changes=[change(1, billing_row("U1", status="past_due"))],
    )
    incremental.incremental_reconciliation(spark, data_dir, warehouse.path)
    august_offset = 30 * 86400
    late_change = change(2, billing_row("U1"), at=-5, lag=august_offset)
    append_rows(
        data_dir,
        "billing_changes",
        [late_change, change(3, billing_row("U2"), at=august_offset)],
    )
    incremental.incremental_reconciliation(spark, data_dir, warehouse.path)

    table_name = incremental.CURRENT_RECONCILIATION
    batch_dfs = map(
        spark.read.parquet, warehouse.database(table_name).locations(table_name)
    )
    written_ids = [
        sorted(row.user_id for row in df.select("user_id").collect())
        for df in batch_dfs
    ]
    assert written_ids == [sorted(users), ["U1"], ["U2"]]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (incremental.upsert_delete_insert, incremental.REFRESHED_BILLING),
        (incremental.merge_internal_changes, incremental.CURRENT_INTERNAL),
        (incremental.incremental_reconciliation, incremental.CURRENT_RECONCILIATION),
    ],
)
def test_replayed_changes_are_not_reapplied(spark, tmp_path, warehouse, job, table):
    feeds = {
        feed: [
            change(1, make_row("A")),
            change(2, make_row(None)),
            change(3, make_row("A"), at=30 * 86400),
        ]
        for feed, make_row in (
            ("internal_changes", app_row),
            ("billing_changes", billing_row),
        )
    }
    data_dir = write_tables(tmp_path / "data", **feeds)
    job(spark, data_dir, warehouse.path)
    locations = warehouse.database(table).locations(table)
    for feed, rows in feeds.items():
        append_rows(data_dir, feed, rows[:2])
    job(spark, data_dir, warehouse.path)
    assert (
        len(locations) == 3 and warehouse.database(table).locations(table) == locations
    )


def test_late_rows_do_not_overwrite_changes_from_later_month(
    spark, tmp_path, warehouse
):
    august_offset = 30 * 86400
    table_name = incremental.REFRESHED_BILLING
    first_batch = [change(1, billing_row("A")), change(2, billing_row("C"))]
    first_batch.append(change(3, billing_row("A"), august_offset))
    first_batch.append(change(4, billing_row("B"), august_offset, deleted=True))
    data_dir = write_tables(
        tmp_path / "data",
        billing_subscriptions=map(billing_row, "ABCDE"),
        billing_changes=first_batch,
    )
    incremental.upsert_delete_insert(spark, data_dir, warehouse.path)
    # Corrupt the already processed files to verify that they are not read again.
    for file in (tmp_path / "data" / "billing_changes.parquet").iterdir():
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    late_changes = [
        change(change_id, billing_row(user))
        for change_id, user in enumerate("ABCD", start=5)
    ]
    append_rows(data_dir, "billing_changes", late_changes)
    with failing_commit(published=True):
        incremental.upsert_delete_insert(spark, data_dir, warehouse.path)

    database = warehouse.database(table_name)
    columns = ("customer_id", "change_id")
    current_df = keyed.read_current_rows(database, table_name).select(*columns)
    assert_same_rows(
        current_df.collect(), [("A", 3), ("C", 2), ("C", 7), ("D", 8), ("E", None)]
    )
    written_df = spark.read.parquet(database.locations(table_name)[-1]).select(*columns)
    assert_same_rows(written_df.collect(), [("C", 2), ("C", 7), ("D", 8)])


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("name", ["upsert_delete_insert", "merge_internal_changes"])
def test_batches_too_large_to_broadcast_match_reference_sql(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(sketches, "fits_broadcast", lambda df: False)
    assert_matches_sql(
        discover_jobs()[name](spark, hostile_dir), hostile_dir, DEFINITIONS.sql(name)
    )


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_processes_rows_exactly_once_across_restarts(
    spark, tmp_path, warehouse, job
):
    data_dir, append_second_batch = write_in_two_batches(tmp_path / "data")
    # Fail after the first micro-batch is published but before the checkpoint records it.
    with failing_commit(published=True):
        job(spark, data_dir, warehouse.path)
    append_second_batch()
    resumed_df = job(spark, data_dir, warehouse.path)
    assert_matches_sql(resumed_df, data_dir, DEFINITIONS.sql(job.__name__))


def test_stream_starts_on_empty_source_and_recovers_from_failed_batch(
    spark, tmp_path, warehouse
):
    lookups = {
        "plan_mapping": [("Trial", "TRIAL")],
        "status_mapping": [("active", "ACTIVE")],
    }
    for table_name, rows in lookups.items():
        append_rows(tmp_path, table_name, rows)
    (tmp_path / "billing_changes.parquet").mkdir()

    def run_staging():
        trigger = Pace(files_per_batch=1)
        return loading.stream_stage_billing_changes(
            spark, str(tmp_path), warehouse.path, trigger
        )

    assert run_staging().isEmpty()
    for change_id in (1, 2, 1):
        append_rows(tmp_path, "billing_changes", [change(change_id, billing_row("A"))])
    with failing_commit(after=1):
        run_staging()
    assert sorted(row.change_id for row in run_staging().collect()) == [1, 2]


def test_stream_raises_when_checkpoint_is_missing_for_existing_state(
    spark, empty_dir, warehouse
):
    with warehouse.database(state.BILLING_STATE).transaction() as transaction:
        transaction.record("last_batch", 3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        state.stream_current_billing_state(spark, empty_dir, warehouse.path)


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", billing_changes=[change(1, billing_row("A"))]
    )
    table_name = state.BILLING_STATE
    trigger = Pace(interval="1 second")
    table = keyed.KeyedTable(
        warehouse.database(table_name), table_name, ["customer_id"]
    )

    def wait_for_customers(expected_ids):
        deadline = time.monotonic() + 120
        while (
            not table.exists()
            or set(collect_by_key(table.read(), "customer_id")) != expected_ids
        ):
            assert time.monotonic() < deadline
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            state.stream_current_billing_state, spark, data_dir, warehouse.path, trigger
        )
        try:
            wait_for_customers({"A"})
            delete_event = change(2, billing_row("A"), deleted=True)
            insert_event = change(3, billing_row("B"))
            append_rows(data_dir, "billing_changes", [delete_event, insert_event])
            wait_for_customers({"B"})
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.change_id for row in future.result().collect()] == [3]


def test_late_arriving_activation_within_sla_retracts_alert(spark, tmp_path, warehouse):
    payments = [change(1, billing_row("A")), change(2, billing_row("B"))]
    data_dir = write_tables(tmp_path / "data", billing_changes=payments)
    database = warehouse.database(alerts.ACTIVATION_SLA)

    def run_and_get_alerted_users():
        alerts.stream_activation_sla(spark, data_dir, warehouse.path)
        alerts_df = keyed.KeyedTable(
            database, alerts.BREACH_ALERTS, ["change_id"]
        ).read()
        return sorted(row.user_id for row in alerts_df.collect())

    assert run_and_get_alerted_users() == ["A", "B"]
    within_sla = change(7, app_row("A"), at=7200)
    outside_sla = change(8, app_row("B"), at=7200.001)
    append_rows(data_dir, "internal_changes", [within_sla, outside_sla])
    assert run_and_get_alerted_users() == ["B"]


def test_late_arriving_write_merges_two_bursts(spark, tmp_path, warehouse):
    writes = [change(10 + offset, app_row("A"), at=offset) for offset in (0, 1, 21, 22)]
    data_dir = write_tables(tmp_path / "data", internal_changes=writes)

    def detect_bursts():
        bursts_df = alerts.stream_double_write_bursts(spark, data_dir, warehouse.path)
        return bursts_df.select("first_change_id", "writes").collect()

    assert_same_rows(detect_bursts(), [(10, 2), (31, 2)])
    append_rows(
        data_dir, "internal_changes", [change(5, app_row("A"), at=11, lag=9 * 86400)]
    )
    assert_same_rows(detect_bursts(), [(5, 5)])
