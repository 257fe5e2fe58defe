"""Read WARC archives in parallel byte ranges by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a page's payload.
Each task therefore reports every candidate record offset along with its successor's offset. The
real records are those reachable from offset 0. Pointer jumping finds them in O(log n) steps, first
within each range and then across ranges.
"""

from __future__ import annotations

import io
import re
from base64 import b32encode
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from hashlib import sha1
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from twinledger.llm.batches import BATCH_BYTES, configure_executors
from twinledger.llm.files import open_file
from twinledger.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    MalformedRecord,
    Record,
    read_records_at,
)
from twinledger.operators.skew import get_shuffle_partitions
from twinledger.sources.scratch import materialize, materialize_and_clean_up

RANGE_BYTES = 16 * 1024 * 1024
UNREADABLE = "unreadable"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")
_HEADER_BYTES = 1024


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the records of all uncompressed or gzip-compressed WARC files under ``path``.

    Each row has the file ``path``, ``offset``, ``record_type``, header ``fields`` keyed by
    lowercase name, ``http_header`` and ``payload``. ``payload_bytes`` and ``payload_digest``
    (Base32 SHA-1) are computed from the payload, except for revisit records, which report the
    values declared for the original payload.

    If the record chain breaks before EOF, one row of type ``unreadable`` reports the offset and a
    ``reason`` field, and the rest of the file is skipped. Empty files produce no rows, and a record
    may be larger than a range.
    """
    configure_executors(spark)
    start_offsets = materialize_and_clean_up(
        spark, partial(_find_first_record_offsets, spark, path, range_bytes)
    )
    return start_offsets.repartition(get_shuffle_partitions(start_offsets)).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_first_record_offsets(
    spark: SparkSession, path: str, range_bytes: int
) -> DataFrame:
    """Return the ``offset`` of the first real record in each range that contains one."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = materialize(listing.select("path", "length").where("length > 0"))
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.select("path", starts.alias("offset")).repartition(
        get_shuffle_partitions(files)
    )
    exit_offsets = materialize(
        ranges.mapInArrow(
            partial(_find_exit_offsets, range_bytes),
            "path string, offset long, target long",
        )
    )
    join_keys = ["path", "offset"]
    target_cols = ["path", col("target").alias("offset")]
    reachable = files.select("path", lit(0).cast("long").alias("offset"))
    jumps = materialize(
        exit_offsets.join(
            exit_offsets.select(*target_cols).union(reachable).distinct(), join_keys
        )
    )
    max_hops = ((files.agg(F.max("length")).first()[0] or 1) - 1) // range_bytes
    for step in range(max_hops.bit_length()):
        if step:
            next_jumps = jumps.toDF("path", "target", "beyond")
            doubled_jumps = jumps.join(next_jumps, ["path", "target"])
            jumps = materialize(
                doubled_jumps.select(*join_keys, col("beyond").alias("target"))
            )
        reachable = materialize(
            reachable.union(reachable.join(jumps, join_keys).select(*target_cols))
        )
    return reachable


def _open_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, BinaryIO, bool, int, int]]:
    """Open each row's file and yield ``(path, file, compressed, offset, range_end)``."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with io.BufferedReader(open_file(row["path"]), 1 << 18) as file:
            end = min((row["offset"] // range_bytes + 1) * range_bytes, file.raw.size())
            yield row["path"], file, file.read(len(GZIP_MAGIC)) == GZIP_MAGIC, row[
                "offset"
            ], end


def _find_exit_offsets(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``target`` offset, if any, where each candidate record's chain exits its range."""
    for path, file, compressed, start, end in _open_ranges(range_bytes, batches):
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        links = []
        file.seek(start)
        for match in re.finditer(
            re.escape(magic), file.read(end - start + len(magic) - 1)
        ):
            with suppress(MalformedRecord):
                deque(
                    read_records_at(file, start + match.start(), compressed), maxlen=0
                )
                links.append((start + match.start(), file.tell()))
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        tails = np.searchsorted(
            offsets, np.where(np.isin(successors, offsets), successors, offsets)
        )
        for _ in range(len(links).bit_length()):
            tails = tails[tails]
        exits_range = successors[tails] >= end
        columns = [
            pa.repeat(path, exits_range.sum()),
            offsets[exits_range],
            successors[tails][exits_range],
        ]
        yield pa.record_batch(columns, ["path", "offset", "target"])


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_record_chain(*split) for split in _open_ranges(range_bytes, batches)
    ):
        rows.append(row)
        buffered_bytes += len(row.get("payload", b"")) + _HEADER_BYTES
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_record_chain(
    path: str, file: BinaryIO, compressed: bool, offset: int, end: int
) -> Iterator[dict]:
    while offset < end:
        location = {"path": path, "offset": offset}
        try:
            for record in read_records_at(file, offset, compressed):
                yield location | _record_to_row(record)
        except MalformedRecord as error:
            yield location | {
                "record_type": UNREADABLE,
                "fields": {"reason": str(error)},
            }
            return
        offset = file.tell()


def _record_to_row(record: Record) -> dict:
    header, payload = record.http_parts()
    record_type = record.fields.get("warc-type")
    if record_type == "revisit":
        length_match = _HTTP_LENGTH.search(header)
        length = length_match and int(length_match[1])
        digest = (
            record.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        length = len(payload)
        digest = b32encode(sha1(payload).digest()).decode()
    return {
        "record_type": record_type,
        "fields": record.fields,
        "http_header": header.decode("latin-1"),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }
