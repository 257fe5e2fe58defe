"""Read a directory of workbook sheets exported as CSV files.

A sheet is either ``<sheet name>.csv`` or any number of files under ``<sheet name>/`` (or
``sheet=<sheet name>/``). Every file starts with its own header. Files with a ``.csv`` or ``.txt``
extension (case-insensitive) or no extension are read, and may be compressed. All other files are
listed with the reason they were skipped.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from twinledger.functions.records import NULL_MARKERS
from twinledger.operators.sheets import Sheets
from twinledger.sources import multiline
from twinledger.sources.folder import File, Folder, escape_glob_path

# Maximum header size in bytes. The driver reads no more than this from each file.
MAX_HEADER_LENGTH = 1024 * 1024
# Limit on the total size of paths and headers in one load, enough for about a million files.
MAX_LISTING_BYTES = 256 * 1024 * 1024
EMPTY_FILE = "empty_file"
_HEADER_READERS = 32
_SUFFIXES = re.compile(r"(\.csv|\.txt)?(\.gz|\.bz2)?\Z", re.IGNORECASE)
# Spark's readers skip these names, which tools use for metadata and in-progress files.
_HIDDEN_NAME = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_FILES_SCHEMA = pa.schema(
    {
        "file_id": "string",
        "sheet_name": "string",
        "header_text": "binary",
        "unread": "string",
    }
)


@dataclass(frozen=True)
class ExportFormat:
    """CSV format options for the export files.

    If set, ``line_end`` is the only line separator; by default LF, CR and CRLF are all accepted.
    Each line is one record unless ``multiline`` is set, in which case quoted fields may contain
    line breaks and records end in LF or CRLF.
    """

    line_end: str | None = None
    multiline: bool = False
    null_markers: tuple[str, ...] = NULL_MARKERS

    def __post_init__(self):
        if self.multiline and self.line_end:
            raise ValueError(
                "files with line breaks in cells cannot have a line end of their own"
            )


PLAIN_CSV = ExportFormat()
MULTILINE_CSV = ExportFormat(multiline=True)


def is_deferred() -> Column:
    """Flag fragments and possible headers in :meth:`ExportFolder.sheets` lines joined to files."""
    return col("origin").isNotNull() | col("line_text").eqNullSafe(col("header_text"))


class ExportFolder:
    """Lists the files of an export and reads their records. A file's ``file_id`` is its URI.

    A task cannot distinguish a header from an identical record, or complete a record that crosses
    a split boundary. Such lines are deferred and later resolved by :meth:`settle`.
    """

    def __init__(
        self, spark: SparkSession, export_dir: str, export_format: ExportFormat
    ):
        self._folder = Folder(spark, export_dir)
        self._format = export_format
        self._line_end = "\n" if export_format.multiline else export_format.line_end
        if not self._folder.exists():
            raise FileNotFoundError(f"export folder not found: {export_dir}")
        self._listed = list(self._descriptions())
        files_df = spark.createDataFrame(
            pa.Table.from_pylist(self._listed, _FILES_SCHEMA)
        )
        self.files = files_df.withColumn(
            "header_text", col("header_text").cast("string")
        )

    def sheets(self, file_ids: Collection[str]) -> Sheets:
        """Read the lines of the given files. Large files are split across multiple tasks."""
        paths = [
            escape_glob_path(file["path"])
            for file in self._listed
            if file["file_id"] in file_ids
        ]
        text_df = self._folder.spark.read.schema("line_text string").text(
            paths, lineSep=self._line_end, recursiveFileLookup=True
        )
        lines_df = text_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            "line_text",
        )
        if self._format.multiline:
            return self._as_sheets(multiline.assemble_records_and_fragments(lines_df))
        return self._as_sheets(lines_df.withColumn("origin", lit(None).cast("bigint")))

    def settle(self, deferred_df: DataFrame) -> Sheets:
        """Resolve deferred lines by reassembling fragments and dropping one header per file."""
        records_df = multiline.join_fragments(deferred_df)
        headers_df = self.files.select("file_id", "header_text")
        window = Window.partitionBy("file_id", "line_text").orderBy("file_id")
        ranked_df = records_df.join(headers_df, "file_id").withColumn(
            "copy", row_number().over(window)
        )
        data_df = ranked_df.filter("line_text != header_text OR copy > 1")
        return self._as_sheets(data_df.select(*records_df.columns))

    def _as_sheets(self, lines_df: DataFrame) -> Sheets:
        return Sheets(self.files.drop("unread"), lines_df, self._format.null_markers)

    def _descriptions(self) -> Iterator[dict]:
        describe_file = partial(self._describe, self._folder.qualified())
        listing_bytes = 0
        with ThreadPoolExecutor(_HEADER_READERS) as pool:
            for file in pool.map(describe_file, self._folder.files()):
                listing_bytes += len(file["path"]) + len(file["header_text"] or b"")
                if listing_bytes > MAX_LISTING_BYTES:
                    pool.shutdown(cancel_futures=True)
                    raise ValueError(
                        f"{self._folder.path} has too many files; load them in parts"
                    )
                yield file

    def _describe(self, root: str, file: File) -> dict:
        parts = file.path.removeprefix(root).split("/")[1:] or [
            file.path.rpartition("/")[2]
        ]
        suffix_match = _SUFFIXES.search(parts[-1])
        header = None
        skip_reason = None
        if not file.size:
            skip_reason = EMPTY_FILE
        elif any(map(_HIDDEN_NAME.fullmatch, parts)):
            skip_reason = "hidden_name"
        elif not suffix_match[1] and "." in parts[-1][: suffix_match.start()]:
            skip_reason = "unknown_suffix"
        elif (header := self._header(file)) is None:
            skip_reason = "no_header"
        elif header == BOM_UTF8 and file.size == len(header):
            skip_reason = EMPTY_FILE
        return {
            "file_id": self._folder.uri(file),
            "path": file.path,
            "sheet_name": _SUFFIXES.sub("", parts[0].removeprefix("sheet=")),
            "header_text": header and header.removeprefix(BOM_UTF8),
            "unread": skip_reason,
        }

    def _header(self, file: File) -> bytes | None:
        header_lines = []
        with closing(
            self._folder.lines(file, self._line_end, MAX_HEADER_LENGTH)
        ) as lines:
            for line in lines:
                header_lines.append(line)
                header = b"\n".join(header_lines)
                if not self._format.multiline:
                    return header
                if not multiline.ends_in_quotes(header.removeprefix(BOM_UTF8)):
                    return header.removesuffix(b"\r")
        return None
