"""Read CSV records with line breaks in quoted fields while keeping the files splittable.

A task does not know whether its split starts inside a quoted field. The first pass computes each
split's ending quote state for both possible starting states; chaining these from the start of each
file gives the actual state. The second pass then assembles lines into records within each split.
Only the *fragments* of records that cross a split boundary are shuffled.

A quoted field continues onto the next line only if the current line is well-formed so far. A stray
quote therefore corrupts only its own record, not the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    isnull,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from twinledger.sources.workers import ship_library

# A quoted field still open after this many bytes is treated as an unclosed quote.
MAX_RECORD_BYTES = 64 * 1024 * 1024
_QUOTED_TEXT_PATTERN = r'(?:[^"]|"")*'
_OPEN_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*),)*"{_QUOTED_TEXT_PATTERN}'
)
# Match a line that ends inside quotes, given that it starts outside (index 0) or inside (index 1).
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_OPEN_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED_TEXT_PATTERN}(?:",{_OPEN_QUOTE_PATTERN})?\z',
)

# An input split, identified by its file ID and start offset.
Split = tuple[str, int]
# File ID -> split offset -> offset of the split where the carried-over record began, if any.
Origins = dict[str, dict[int, int | None]]


def ends_in_quotes(text: bytes) -> bool:
    """Return whether a record prefix ends inside a quoted field."""
    return pc.match_substring_regex(
        pa.scalar(text), _ENDS_IN_QUOTES_PATTERNS[False]
    ).as_py()


def assemble_records_and_fragments(lines_df: DataFrame) -> DataFrame:
    """Assemble ``line_text`` into records per ``file_id`` and ``split``. Requires scan order.

    ``origin`` is null for a complete record; for a fragment, it is the split where its record
    starts. The driver collects one row per split, and Spark's own plan already lists every split.
    """
    spark = lines_df.sparkSession
    ship_library(spark)
    lines_df = lines_df.withColumn("line_text", col("line_text").cast("binary"))
    state_schema = (
        "file_id string, split long, ends_inside array<boolean>, closes boolean"
    )
    origins: Origins = {}
    for file_id, split, end_states, closes_record in sorted(
        lines_df.mapInArrow(_compute_split_end_states, state_schema).collect()
    ):
        if file_id not in origins:
            origins[file_id], origin = {}, None
        origins[file_id][split] = origin
        if origin is None or closes_record:
            origin = split if end_states[origin is not None] else None
    broadcast_origins = spark.sparkContext.broadcast(origins)
    records_df = lines_df.mapInArrow(
        lambda batches: _assemble_records(batches, broadcast_origins.value),
        "file_id string, split long, line_text binary, origin long",
    )
    text = col("line_text").cast("string")
    trimmed = when(isnull("origin"), _strip_trailing_cr(text)).otherwise(text)
    return records_df.withColumn("line_text", trimmed)


def join_fragments(df: DataFrame) -> DataFrame:
    """Concatenate fragments into records and pass complete records through unchanged.

    Fragments of a record over ``MAX_RECORD_BYTES`` stay separate and are flagged ``endless``.
    """
    record_bytes = F.sum(octet_length("line_text")).over(
        Window.partitionBy("file_id", "origin")
    )
    fragments_df = df.filter(col("origin").isNotNull()).withColumn(
        "endless", record_bytes > MAX_RECORD_BYTES
    )
    sorted_fragments = sort_array(collect_list(struct("split", "line_text")))
    assembled_df = fragments_df.groupBy(
        "file_id", "origin", "endless", when(fragments_df.endless, fragments_df.split)
    ).agg(
        _strip_trailing_cr(array_join(sorted_fragments["line_text"], "\n")).alias(
            "line_text"
        )
    )
    complete_df = df.filter(col("origin").isNull()).select(
        "file_id", "line_text", lit(False)
    )
    return assembled_df.select("file_id", "line_text", "endless").union(complete_df)


def _strip_trailing_cr(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            file_ids, splits = batch["file_id"], batch["split"]
            is_boundary = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in (file_ids, splits))
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                yield (file_ids[start].as_py(), splits[start].as_py()), batch[
                    "line_text"
                ][start:stop]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, starting outside (row 0) or inside (row 1).

    Each line resets the quote state to a fixed value, preserves it or toggles it. The state after
    a line is therefore the value of the last reset, inverted once for each toggle since then.
    """
    matches = (
        pc.match_substring_regex(lines, pattern) for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    if_outside, if_inside = map(np.asarray, matches)
    parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(lines)), -1)
    )
    return parity ^ np.where(
        last_reset >= 0, (if_outside ^ parity)[last_reset], [[False], [True]]
    )


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file_id, split), chunks in _group_by_split(batches):
        in_quotes = np.array([False, True])
        closes_record = False
        for lines in chunks:
            states = _compute_quote_states(lines)[in_quotes.astype(int)]
            in_quotes = states[:, -1]
            closes_record = closes_record or not states[1].all()
        row = {
            "file_id": file_id,
            "split": split,
            "ends_inside": in_quotes.tolist(),
            "closes": closes_record,
        }
        yield pa.RecordBatch.from_pylist([row])


def _assemble_records(
    batches: Iterator[pa.RecordBatch], origins: Origins
) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        file_id, start = split
        origin, buffer = origins[file_id][start], []
        in_quotes = origin is not None
        for lines in chunks:
            states = _compute_quote_states(lines)[int(in_quotes)]
            in_quotes = states[-1]
            record_ends = np.flatnonzero(~states) + 1
            if len(record_ends):
                first_record = pa.concat_arrays([*buffer, lines[: record_ends[0]]])
                yield _build_record_batch(
                    split, first_record, [0, len(first_record)], origin
                )
                yield _build_record_batch(split, lines, record_ends, None)
                origin = None
                buffer = []
                lines = lines[record_ends[-1] :]
            buffer.append(lines)
        if in_quotes:
            fragment = pa.concat_arrays(buffer)
            yield _build_record_batch(
                split, fragment, [0, len(fragment)], start if origin is None else origin
            )


def _build_record_batch(
    split: Split, lines: pa.Array, offsets, origin: int | None
) -> pa.RecordBatch:
    records = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
    )
    file_ids, splits, origins = (
        pa.repeat(value, len(records))
        for value in (*split, pa.scalar(origin, pa.int64()))
    )
    return pa.record_batch(
        {"file_id": file_ids, "split": splits, "line_text": records, "origin": origins}
    )
