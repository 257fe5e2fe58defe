"""Write pages to WARC archives with payload deduplication."""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    octet_length,
    sha1,
    struct,
)

from twinledger.llm.batches import configure_executors, sanitize_text
from twinledger.llm.files import (
    create_file,
    partition_file_name,
    require_empty_output_dir,
)
from twinledger.llm.warc_records import serialize_record
from twinledger.operators.skew import split_join
from twinledger.sources.folder import Folder
from twinledger.sources.scratch import materialize, materialize_and_clean_up

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_warc(
    pages_df: DataFrame, path: str, min_revisit_bytes: int = 0, compressed: bool = True
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the file sizes.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response record, and the rest become revisit records containing only its
    HTTP header. Duplicate payloads are dropped before the shuffle. Ids are stored in the
    ``Page-ID`` and ``Refers-To-Page-ID`` headers. A non-empty output directory is rejected, and a
    ``_SUCCESS`` marker is written on completion.

    Null html is treated as empty, a null url becomes ``about:blank``, and invalid url characters
    are percent-encoded. Null ids sort last, and exactly one of any tied or duplicate rows becomes
    the response. Other columns are ignored. Empty input produces no WARC files.
    """
    spark = pages_df.sparkSession
    configure_executors(spark)
    folder = require_empty_output_dir(spark, path)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    def write_partitions() -> DataFrame:
        return _build_records(pages_df, min_revisit_bytes).mapInArrow(
            partial(_write_file, folder, now, compressed), "file string, n_bytes long"
        )

    files_df = materialize_and_clean_up(spark, write_partitions)
    Folder(spark, folder).create("_SUCCESS", b"")
    return files_df


def _build_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build response rows with ``payload`` and revisit rows with ``original`` and ``copies``."""
    html = sanitize_text("html")
    page_id = col("page_id").cast("long")
    url = make_valid_utf8("url").alias("url")
    df = pages_df.select(
        struct(page_id.isNull().alias("no_id"), page_id.alias("id"), url).alias("page"),
        sha1(html).alias("digest"),
        octet_length(html).alias("length"),
        html.cast("binary").alias("payload"),
    )
    can_dedup = col("length") >= min_revisit_bytes
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("page"))
    responses_df = (
        df.filter(can_dedup).withColumn("place", row_number).filter("place = 1")
    )
    if min_revisit_bytes > 0:
        responses_df = responses_df.unionByName(
            df.filter(~can_dedup), allowMissingColumns=True
        )

    digests_df = materialize(df.filter(can_dedup).drop("payload"))
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    dups_df = split_join(
        digests_df, originals_df.filter("n > 1").drop("n"), "digest", "inner"
    )
    copies = count("*") - col("page").eqNullSafe(col("original")).cast("int")
    revisits_df = (
        dups_df.groupBy(*dups_df.columns)
        .agg(copies.alias("copies"))
        .filter("copies > 0")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _write_file(
    folder: str, date: str, compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_row := next(rows, None)) is None:
        return
    file_name = partition_file_name(".warc.gz" if compressed else ".warc")
    with create_file(folder, file_name) as stream:
        for row in chain([first_row], rows):
            block = _HTTP_HEADER % row["length"] + (row["payload"] or b"")
            for _ in range(row["copies"] or 1):
                headers = _fields(row, date, f"{file_name} {stream.tell()}")
                stream.write(serialize_record(headers, block, compressed))
        file_size = stream.tell()
    yield pa.record_batch({"file": [file_name], "n_bytes": [file_size]})


def _fields(row: dict, date: str, position: str) -> dict[str, object]:
    """Build the WARC header fields for a record.

    The record id is derived from the payload digest for responses eligible for deduplication, and
    from the file position for all other records.
    """

    def make_record_id(name: str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {name}').urn}>"

    def encode_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", _URI_PUNCTUATION)

    headers = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": make_record_id(row["digest"] if row["place"] else position),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(row["page"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page"]["id"],
    }
    if original := row["original"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(row["digest"]),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return headers
