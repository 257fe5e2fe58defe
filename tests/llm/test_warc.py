"""Test that WARC archives round-trip and that records embedded in payloads are not parsed."""

from __future__ import annotations

import gzip
import random
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_tables
from twinledger.llm import queries
from twinledger.llm.tables import read_table
from twinledger.llm.warc_reader import read_warc
from twinledger.llm.warc_writer import write_warc


def record(block: bytes, length: int | None = None) -> bytes:
    """Build a WARC record with a folded header line, as a third-party tool might write it."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: two\r\n lines\r\nContent-Length: %d\r\n\r\n"
    return header % (length or len(block)) + block + b"\r\n\r\n"


@pytest.mark.usefixtures("small_hot_keys")
def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 30_000),
        record(b"x").decode(),
        *["copy"] * 20,
    ]
    urls = (None, "http://a.example/ é\r\nPage-ID: 1")
    rows = [(n, urls[n % 2], html) for n, html in enumerate(htmls)]
    rows += [
        (90, "u", "twice"),
        (90, "u", "twice"),
        (None, "u", "copy"),
        (None, None, "no id"),
    ]
    expected, first_page_ids = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        first_page_ids.setdefault(payload, page_id)
    actual = queries.warc_archive(
        spark, write_tables(tmp_path, pages=rows[::-1])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("compressed", [False, True])
def test_payloads_round_trip_across_split_boundaries(spark, tmp_path, compressed):
    embedded_warc = (record(b"inner") * 40).decode()
    htmls = [
        embedded_warc,
        embedded_warc,
        "small",
        "small",
        embedded_warc[:-4],
        *(f"page {n}" for n in range(30)),
    ]
    data_dir = write_tables(
        tmp_path, pages=[(n, f"u{n}", html) for n, html in enumerate(htmls)]
    )
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = str(tmp_path / "web archive")
    write_warc(pages_df, archive_dir, min_revisit_bytes=6, compressed=compressed)
    actual = read_warc(spark, archive_dir, 701).collect()
    actual.sort(key=lambda row: int(row.fields["page-id"]))
    assert [row.payload.decode() for row in actual] == [embedded_warc, "", *htmls[2:]]
    assert actual[1].fields["warc-refers-to"] == actual[0].fields["warc-record-id"]
    assert len({row.fields["warc-record-id"] for row in actual}) == len(htmls)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)


def test_reads_third_party_archives_with_embedded_records_and_corruption(
    spark, tmp_path
):
    embedded_records = [
        gzip.compress(record(b"inner")) * 9,
        record(b"inner") * 9,
        record(b"", 10**17),
    ]
    blocks = [*embedded_records, b"", *embedded_records]
    records = list(map(record, blocks))
    members = [gzip.compress(record_bytes, compresslevel=0) for record_bytes in records]
    # The last three files are intentionally corrupt.
    files = {
        "plain": b"".join(records),
        "members": b"".join(members),
        "one_member": gzip.compress(b"".join(records)),
        "empty": b"",
        "cut": b"".join(members)[:-5],
        "holed": records[0] + b"junk" + b"".join(records),
        "other": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual = {name: [] for name in files}
    for row in read_warc(spark, str(tmp_path), 257).orderBy("offset").collect():
        is_readable = (
            row.record_type == "resource" and row.fields["note"] == "two lines"
        )
        actual[row.path.rpartition("/")[2]].append(
            row.payload if is_readable else row.record_type
        )
    assert sorted(actual.pop("one_member")) == sorted(blocks)
    assert actual == {
        "plain": blocks,
        "members": blocks,
        "empty": [],
        "cut": [*blocks[:-1], "unreadable"],
        "holed": [blocks[0], "unreadable"],
        "other": ["unreadable"],
    }
