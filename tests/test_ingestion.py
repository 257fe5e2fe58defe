"""Tests for ingesting directories of CSV files. The malformed lines are synthetic."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal
from random import Random
from urllib.parse import unquote

import pytest

from tests.support import (
    APP_HEADER,
    BILLING_HEADER,
    assert_same_rows,
    collect_by_key,
    failing_write,
    run_sql,
    session_settings,
    write_files,
)
from twinledger.operators import sheets
from twinledger.plans import exports, ingestion
from twinledger.sources import multiline
from twinledger.sources.exports import MULTILINE_CSV
from twinledger.sources.lookups import DEFAULT_ENTRIES

SHEETS = {
    "Internal Subscriptions.csv": (
        '\ufeffUser ID,Plan,"status",start date,end_date,last_updated,Notes\r\n'
        'A1,TRIAL,trial,2024-03-10,NA,2024-03-10 10:00:00,"said ""hi"", twice"\r\n'
        'A2, TRIAL,"null",2024-03-10,,,\r\n'
        "\r\n"
        "A3,TRIAL\r\n"
        'A4,TRI"AL,trial,,,,\r\n'
        "A5,,,,,,,\r\n"
    ),
    "billing_subscriptions/march.csv": f"{BILLING_HEADER}\nA1,Trial,active,,,\nA1,Trial,active,,,",
    "billing_subscriptions/late/april.csv": "status,customer_id\npast_due,B1\nstatus,customer_id\n",
    "billing_subscriptions/clash.csv": "status,Status \nactive,active\n",
    "2025 Promo+Codes 5%.csv": "Code,dw_id\nSPRING,7\n",
    "Read me.csv": "Topic\n",
    "notes.md": "not a sheet",
}


def get_rejection_reasons(database):
    """Return the rejection reason for each file that was not loaded, keyed by file name."""
    rejected = database.read(ingestion.FILE_VERDICTS).dropna(subset="reason").collect()
    return {
        unquote(row.dw_source_file.rpartition("/")[2]): row.reason for row in rejected
    }


@pytest.fixture
def export_dir(tmp_path):
    return write_files(tmp_path / "the exports", SHEETS)


def test_maps_columns_by_name_and_rejects_malformed_lines(spark, export_dir, warehouse):
    for _ in range(2):
        row_counts = ingestion.ingest_subscriptions(export_dir, warehouse.raw)
    assert row_counts == {"internal_subscriptions": 2, "billing_subscriptions": 4}

    app_rows = collect_by_key(warehouse.raw.read("internal_subscriptions"))
    assert (app_rows["A1"].status, app_rows["A1"].end_date) == ("trial", None)
    assert (app_rows["A2"].plan, app_rows["A2"].status) == (" TRIAL", None)
    assert (
        app_rows["A1"].dw_id != app_rows["A2"].dw_id
        and app_rows["A1"].dw_modified_by == "job"
    )
    assert (
        app_rows["A1"].dw_extract_timestamp_myt
        <= app_rows["A1"].dw_source_write_timestamp_myt
    )
    assert_same_rows(
        warehouse.raw.read("billing_subscriptions")
        .select("customer_id", "status")
        .collect(),
        [
            ("A1", "active"),
            ("A1", "active"),
            ("B1", "past_due"),
            ("customer_id", "status"),
        ],
    )
    assert_same_rows(
        warehouse.raw.read(ingestion.REJECTED_LINES)
        .select("reason", "line_text")
        .collect(),
        [
            ("blank_line", ""),
            ("too_few_fields", "A3,TRIAL"),
            ("bad_quoting", 'A4,TRI"AL,trial,,,,'),
            ("too_many_fields", "A5,,,,,,,"),
            ("bad_header", "active,active"),
        ],
    )
    assert get_rejection_reasons(warehouse.raw) == {
        "clash.csv": "colliding_names",
        "notes.md": "unknown_suffix",
        "2025 Promo+Codes 5%.csv": "other_sheet",
        "Read me.csv": "other_sheet",
    }


def test_every_file_is_loaded_or_has_rejection_reason(tmp_path, warehouse):
    loaded = ["a.csv", "b.Csv", "part-00000", "c [1]{2}*.TXT", "day=1/ü.csv"]
    hidden = ["_late.csv", ".partial/d.csv", "e.csv._COPYING_"]
    files = {
        f"users/{name}": f"origin\n{name}\n" for name in [*loaded, *hidden, "f.xlsx"]
    }
    files |= {
        "_Refunds.csv": "id\n1\n",
        "users/empty.csv": "",
        "users/endless.csv": "x" * 2**21,
    }
    input_dir = write_files(tmp_path / "in", files | {"users/marked.csv": "\ufeff"})
    assert ingestion.load_all_sheets(input_dir, warehouse.raw) == {"users": 5}
    assert sorted(
        row.origin for row in warehouse.raw.read("users").collect()
    ) == sorted(loaded)
    assert get_rejection_reasons(warehouse.raw) == {
        **dict.fromkeys(
            ["_late.csv", "d.csv", "e.csv._COPYING_", "_Refunds.csv"], "hidden_name"
        ),
        **dict.fromkeys(["empty.csv", "marked.csv"], "empty_file"),
        "endless.csv": "no_header",
        "f.xlsx": "unknown_suffix",
    }


def test_quoted_multiline_field_is_parsed_as_one_record(tmp_path, warehouse):
    note = 'first\r\nx,x\r\n"last"'
    content = (
        'user_id,"Long\nnote"\r\n'
        'A1,"first\r\nx,x\r\n""last"""\r\n'
        'A2,5" disk\r\nA3,\r\nA4,"open\nA5,'
    )
    input_dir = write_files(tmp_path / "in", {"notes.csv": content})
    ingestion.load_all_sheets(input_dir, warehouse.raw, export_format=MULTILINE_CSV)
    stored_df = warehouse.raw.read("notes").select("user_id", "long_note")
    assert_same_rows(stored_df.collect(), [("A1", note), ("A3", None)])
    rejected_df = warehouse.raw.read(ingestion.REJECTED_LINES).select(
        "reason", "line_text"
    )
    assert_same_rows(
        rejected_df.collect(),
        [("bad_quoting", 'A2,5" disk'), ("bad_quoting", 'A4,"open\nA5,')],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_across_partitions(
    spark, tmp_path, warehouse, line_end
):
    rng = Random(0)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\r", "\nid,note\n"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(300)]
    notes[100] = "1,looks like a record\n" * 200
    rows = [*((str(n), note) for n, note in enumerate(notes)), ("id", "note")]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("id", "note"), *rows])
    input_dir = write_files(tmp_path / "in", {"notes.csv": buffer.getvalue()})
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "401",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_split_conf):
        for _ in range(2):
            ingestion.load_all_sheets(
                input_dir, warehouse.raw, "job", MULTILINE_CSV, replacing=True
            )
    assert_same_rows(warehouse.raw.read("notes").select("id", "note").collect(), rows)
    assert warehouse.raw.read(ingestion.REJECTED_LINES).isEmpty()


def test_record_with_unclosed_quote_is_rejected_in_chunks(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(multiline, "MAX_RECORD_BYTES", 500)
    input_dir = write_files(
        tmp_path / "in", {"notes.csv": 'note\nfine\n"' + "more\n" * 300}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        row_counts = ingestion.load_all_sheets(
            input_dir, warehouse.raw, "job", MULTILINE_CSV
        )
    assert row_counts == {"notes": 1}
    rejected = warehouse.raw.read(ingestion.REJECTED_LINES).collect()
    assert [row.reason for row in rejected] == ["unclosed_quote"] * 4


def test_missing_directory_raises_and_missing_sheet_warns(
    spark, tmp_path, warehouse, caplog
):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_subscriptions(str(tmp_path / "nowhere"), warehouse.raw)
    input_dir = tmp_path / "zipped"
    input_dir.mkdir()
    content = gzip.compress(f"{APP_HEADER}\nA1,,,,,\n".encode())
    (input_dir / "internal_subscriptions.csv.gz").write_bytes(content)
    row_counts = ingestion.ingest_subscriptions(str(input_dir), warehouse.raw)
    assert row_counts == {"internal_subscriptions": 1}
    assert "billing_subscriptions" in caplog.text and not warehouse.raw.has(
        "billing_subscriptions"
    )


@pytest.mark.usefixtures("small_hot_keys")
def test_file_split_across_partitions_skips_only_header(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(sheets, "MAX_HEADER_BYTES", 0)
    users = [f"U{i}" for i in range(5000)]
    input_dir = write_files(
        tmp_path / "large",
        {"internal_subscriptions.csv": "\n".join(["user_id", *users])},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        ingestion.ingest_subscriptions(input_dir, warehouse.raw)
    stored_df = warehouse.raw.read("internal_subscriptions")
    assert sorted(
        row.user_id for row in collect_by_key(stored_df, "dw_id").values()
    ) == sorted(users)


def test_append_creates_tables_and_evolves_schema_atomically(
    spark, tmp_path, export_dir, warehouse
):
    database = warehouse.database("sheets")
    promo_table = "t_2025_promocodes_5"
    row_counts = ingestion.load_all_sheets(export_dir, database, modified_by="analyst")
    assert row_counts == {
        "billing_subscriptions": 4,
        "internal_subscriptions": 2,
        "read_me": 0,
        promo_table: 1,
    }
    next_batch_dir = write_files(
        tmp_path / "later",
        {"2025 promocodes 5.csv": "uses,code\n3,FALL\n", "new.csv": "a\n\n"},
    )
    with failing_write("new"):
        ingestion.load_all_sheets(next_batch_dir, database)
    assert database.read(promo_table).count() == 1 and not database.has("new")

    assert ingestion.load_all_sheets(next_batch_dir, database) == {
        "new": 1,
        promo_table: 1,
    }
    assert_same_rows(
        database.read(promo_table)
        .select("code", "_dw_id", "uses", "dw_modified_by")
        .collect(),
        [("SPRING", "7", None, "analyst"), ("FALL", None, "3", "job")],
    )


def test_typed_extracts_are_stored_as_strings(spark, warehouse):
    df = spark.createDataFrame(
        [(7, Decimal("1.50"), date(2024, 3, 10), True, "N/A")],
        "`Request #` int, `Amount (U.S.)` decimal(5,2), day date, ok boolean, note string",
    )
    ingestion.append_extracts({"refunds": df}, warehouse.raw)
    stored_df = warehouse.raw.read("refunds").select(
        "request_", "amount_us", "day", "ok", "note"
    )
    assert_same_rows(stored_df.collect(), [("7", "1.50", "2024-03-10", "true", None)])
    with pytest.raises(ValueError, match="collide"):
        ingestion.append_extracts(
            {"refunds": df.withColumn("ok!", df.ok)}, warehouse.raw
        )


def test_archived_feeds_cast_back_to_original_types(spark, hostile_dir, warehouse):
    profile_df = exports.archive_feeds_as_text(spark, hostile_dir, warehouse.path)
    archived_df = warehouse.database("archive").read("billing_changes")
    restored_df = archived_df.selectExpr(
        "bigint(change_id)", "cast(changed_at AS timestamp_ntz)", "boolean(is_deleted)"
    )
    _, rows = run_sql(
        hostile_dir, "SELECT change_id, changed_at, is_deleted FROM billing_changes"
    )
    assert_same_rows(restored_df.collect(), rows)
    stats = profile_df.filter(
        "table_name = 'billing_changes' AND column_name = 'change_id'"
    ).first()
    assert (stats.filled_count, stats.total_chars) == (
        len(rows),
        sum(len(str(row[0])) for row in rows),
    )


def test_lookups_load_verbatim_and_reject_duplicate_keys(spark, tmp_path, warehouse):
    ingestion.load_lookups(spark, None, warehouse.lookups)
    for name, entries in DEFAULT_ENTRIES.items():
        assert_same_rows(warehouse.lookups.read(name).collect(), entries)

    files = {
        "plan_mapping.csv": '\ufeffinternal_plan,billing_plan\nNULL," Pro, ""Max"" "\nFREE,\n',
        "status_mapping.csv": "original_status,mapped_status\r\nactive,ACTIVE\r\n",
        "user_dq_issue_category.csv": "category,dq_issue,dq_issue_risk_level,associated_columns\n",
    }
    ingestion.load_lookups(
        spark, write_files(tmp_path / "good", files), warehouse.lookups
    )
    files["status_mapping.csv"] += "active,TRIAL\r\n"
    with pytest.raises(ValueError, match="'active' more than once"):
        ingestion.load_lookups(
            spark, write_files(tmp_path / "bad", files), warehouse.lookups
        )
    assert_same_rows(
        ingestion.list_lookup_entries(warehouse.lookups)
        .select("lookup_key", "lookup_value")
        .collect(),
        [(' Pro, "Max" ', "NULL"), ("", "FREE"), ("active", "ACTIVE")],
    )
