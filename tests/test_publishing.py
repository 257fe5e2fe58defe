"""Tests for the outputs of jobs that act on the reconciliation, including after a rerun."""

from pathlib import Path
from urllib.parse import urlparse

from tests.support import (
    app_row,
    assert_same_rows,
    billing_row,
    collect_by_key,
    run_sql,
    write_tables,
)
from twinledger.model import SYSTEMS
from twinledger.plans import remedies, validation
from twinledger.streaming import loading


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, hostile_dir, warehouse
):
    for _ in range(2):
        quarantined_df = validation.quarantine_invalid_rows(
            spark, hostile_dir, warehouse.path
        )
    for system in SYSTEMS:
        valid_rows = (
            warehouse.database(validation.SCREENED).read(system.export).collect()
        )
        invalid_rows = [
            row[1:-1] for row in quarantined_df.collect() if row.source == system.name
        ]
        assert valid_rows and invalid_rows
        assert_same_rows(
            valid_rows + invalid_rows, run_sql(hostile_dir, f"FROM {system.export}")[1]
        )


def test_backfill_is_idempotent(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        internal_subscriptions=map(app_row, ["agreed", "drifted", "unbilled"]),
        billing_subscriptions=[
            *map(billing_row, ["agreed", "lost"]),
            billing_row(
                "drifted", status="canceled", canceled_at="2024-06-01 00:30:00"
            ),
        ],
    )

    def run_backfill():
        merged_df = remedies.backfill_internal_from_billing(
            spark, data_dir, warehouse.path
        )
        records = collect_by_key(merged_df.drop("action", "previous_status"))
        return records, warehouse.staging.progress(remedies.BACKFILLED)

    records, counts = run_backfill()
    assert counts == {"rows": 4, "inserted": 1, "updated": 1}
    assert records["drifted"][2:] == ("CANCELED", "2024-03-10", "2024-06-01")
    assert records["lost"][1:] == ("PRO_ANNUAL", "ACTIVE", "2024-03-10", "9999-12-31")
    assert run_backfill() == (records, {"rows": 4, "inserted": 0, "updated": 0})


def test_provider_backfill_request_overwrites_previous_request(
    spark, tmp_path, warehouse
):
    for user in ("first", 'sec,"ond"'):
        unbilled_rows = [app_row(user, start_date="2025-06-21")]
        data_dir = write_tables(
            tmp_path / user[:3], internal_subscriptions=unbilled_rows
        )
        remedies.provider_backfill_request(spark, data_dir, warehouse.path)
    (location,) = warehouse.core.locations(remedies.PROVIDER_REQUEST_CSV)
    (csv_file,) = Path(urlparse(location).path).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "user_id,plan,internal_status,access_from,access_until,unbilled_days",
        '"sec,""ond""",PRO_ANNUAL,ACTIVE,2025-06-21,2025-07-01,10',
    ]


def test_export_ingest_partitions_by_table_and_stores_column_names(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "data",
        export_files=[
            {"file_id": 1, "sheet_name": "Refunds", "header_text": "ID,Amount (USD)"}
        ],
        export_lines=[(1, 1, "A1,NA"), (2, 1, "A2"), (3, 2, "A3,7")],
    )
    loading.stream_export_ingest(spark, data_dir, warehouse.path)
    database = warehouse.database(loading.EXPORT_INGEST)
    loaded_df, rejected_df = map(
        database.read, (loading.LOADED_ROWS, loading.REJECTED_LINES)
    )
    assert all("/table_name=refunds/" in file for file in loaded_df.inputFiles())
    assert loaded_df.select("columns", "cells").collect() == [
        (["id", "amount_usd"], ["A1", None])
    ]
    assert_same_rows(
        rejected_df.select("line_text", "outcome").collect(),
        [("A2", "bad_line"), ("A3,7", "unknown_file")],
    )
