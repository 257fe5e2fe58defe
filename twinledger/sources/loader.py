"""Load an export directory in one pass: read, validate and write each line without a shuffle."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from twinledger.functions.columns import first_matching_label
from twinledger.functions.stamps import (
    DEFAULT_MODIFIED_BY,
    RAW_AUDIT_COLUMNS,
    SOURCE_FILE,
    local_now,
    raw_audit_columns,
)
from twinledger.operators.sheets import LOADED, Sheets, parse_headers, rejection_reason
from twinledger.session import default_settings, run_concurrently
from twinledger.sources.database import Transaction
from twinledger.sources.exports import (
    EMPTY_FILE,
    PLAIN_CSV,
    ExportFolder,
    ExportFormat,
    is_deferred,
)
from twinledger.sources.folder import Folder, TemporaryFolder

log = logging.getLogger(__name__)

# Sanitized sheet names never contain a hyphen, so these cannot collide with a sheet's table name.
REJECTED_LINES = "rejected-lines"
FILE_VERDICTS = "file-verdicts"
_DEFERRED = "deferred-lines"
# All tables in a load share a single write, which has one column per distinct column name.
MAX_COLUMNS = 5_000

_TARGET = "_target"
_EXTRACT_TIME = "dw_extract_timestamp_myt"
_REJECT_COLUMNS = (SOURCE_FILE, "table_name", "reason", "line_text", _EXTRACT_TIME)
_FILE_VERDICT_COLUMNS = (
    SOURCE_FILE,
    "sheet_name",
    "table_name",
    "header_text",
    "reason",
    _EXTRACT_TIME,
)

Tables = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Loader:
    """Loads the files in ``export_dir``, recording a reason for each line or file not loaded."""

    export_dir: str
    export_format: ExportFormat = PLAIN_CSV
    modified_by: str = DEFAULT_MODIFIED_BY

    def load(
        self,
        transaction: Transaction,
        requested: Tables | None = None,
        replacing: bool = False,
        absent_as_empty: bool = False,
    ) -> dict[str, int]:
        """Load the ``requested`` tables and columns (default: all); return row counts per table.

        A requested table with no loadable file is left unchanged unless ``absent_as_empty`` is set.
        """
        spark = transaction.spark
        stamps = raw_audit_columns(self.modified_by, local_now())
        export = ExportFolder(spark, self.export_dir, self.export_format)
        validation_df = _validate_files(export.files, requested)
        # Safe to collect: one row per file, the same as the listing already held on the driver.
        files = validation_df.collect()
        tables = self._tables(files, requested, absent_as_empty)
        file_ids = {file.file_id for file in files if file.scanned}

        def write_file_report() -> None:
            report_df = validation_df.withColumns(
                {SOURCE_FILE: validation_df.file_id, **stamps}
            )
            write = transaction.replace if replacing else transaction.append
            write(FILE_VERDICTS, report_df.select(*_FILE_VERDICT_COLUMNS).coalesce(1))

        landing = TemporaryFolder(spark, transaction.folder)
        try:
            write_lines = partial(
                _write_to_landing, export, file_ids, tables, stamps, landing
            )
            (counts, schema), _ = run_concurrently(
                spark, (write_lines, write_file_report)
            )
            output_columns = {
                table: [*map(stored_name, tables[table]), *RAW_AUDIT_COLUMNS]
                for table in tables
            }
            for table, columns in (
                output_columns | {REJECTED_LINES: _REJECT_COLUMNS}
            ).items():
                table_schema = StructType([schema[column] for column in columns])
                transaction.adopt(
                    table, landing.child(f"{_TARGET}={table}"), table_schema, replacing
                )
        finally:
            landing.remove()
        for table in (*tables, REJECTED_LINES):
            log.info("%s: %d rows", table, counts[table])
        return {table: counts[table] for table in tables}

    def _tables(
        self, files: list, requested: Tables | None, absent_as_empty: bool
    ) -> Tables:
        """Map each table to write to its requested columns, or to all columns in header order."""
        reason_counts = Counter(
            file.reason for file in files if file.reason not in (None, EMPTY_FILE)
        )
        if reason_counts:
            log.warning(
                "files of %s that are not loaded: %s",
                self.export_dir,
                dict(reason_counts),
            )
        discovered: dict[str, dict] = {}
        for file in files:
            if not file.reason:
                discovered.setdefault(file.table_name, {}).update(
                    dict.fromkeys(file.columns)
                )
        if requested is None:
            if len(set(chain(*discovered.values()))) > MAX_COLUMNS:
                raise ValueError(
                    f"over {MAX_COLUMNS} different columns; load the sheets in parts"
                )
            return {
                table: list(columns) for table, columns in sorted(discovered.items())
            }
        for table in requested.keys() - discovered.keys():
            log.warning("no loadable file of sheet %s in %s", table, self.export_dir)
        return {
            table: requested[table]
            for table in requested
            if table in discovered or absent_as_empty
        }


def _validate_files(files_df: DataFrame, requested: Tables | None) -> DataFrame:
    """Parse headers, then add a ``scanned`` flag and a ``reason`` (null for loadable files)."""
    is_excluded = (
        lit(False) if requested is None else ~col("table_name").isin([*requested])
    )
    skip_reason = coalesce("unread", when(is_excluded, "other_sheet"))
    header_error = first_matching_label(
        {
            "unreadable_header": col("columns").isNull(),
            "colliding_names": ~col("loadable"),
        }
    )
    return parse_headers(files_df).withColumns(
        {"scanned": skip_reason.isNull(), "reason": coalesce(skip_reason, header_error)}
    )


def stored_name(column: str) -> str:
    """Prefix a source column name with an underscore if it collides with an audit column."""
    return f"_{column}" if column in RAW_AUDIT_COLUMNS else column


def _write_to_landing(
    export: ExportFolder,
    file_ids: Collection[str],
    tables: Tables,
    stamps: Mapping[str, Column],
    landing: Folder,
) -> tuple[Counter, StructType]:
    """Write the files' lines partitioned by target; return row counts per target and the schema."""
    spark = landing.spark

    def append_and_count(df: DataFrame) -> Counter:
        df.write.parquet(landing.path, "append", _TARGET)
        written_df = spark.read.schema(df.schema).parquet(landing.path)
        return Counter(dict(written_df.groupBy(_TARGET).count().collect()))

    # Both passes over multiline files must use identical splits, even if the executors change.
    min_partitions = str(spark.sparkContext.defaultParallelism)
    with default_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions}):
        routed_df = _route_lines(
            export.sheets(file_ids), tables, stamps, {_DEFERRED: is_deferred()}
        )
        counts = append_and_count(routed_df)
    # Usually the only deferred lines are the headers, which need no further processing.
    if counts[_DEFERRED] > len(file_ids):
        deferred_df = spark.read.parquet(
            landing.child(f"{_TARGET}={_DEFERRED}")
        ).selectExpr(
            f"{SOURCE_FILE} AS file_id",
            "_split AS split",
            "_origin AS origin",
            "line_text",
        )
        exclusions = {"unclosed_quote": col("endless")}
        counts = append_and_count(
            _route_lines(export.settle(deferred_df), tables, stamps, exclusions)
        )
    return counts, routed_df.schema


def _route_lines(
    sheets: Sheets,
    tables: Tables,
    stamps: Mapping[str, Column],
    exclusions: Mapping[str, Column],
) -> DataFrame:
    """Assign each line a target and project it onto the union of all targets' columns."""
    column_names = list(dict.fromkeys(chain(*tables.values())))
    lines_df = sheets.named_cells(column_names, exclusions)
    is_loaded = col("outcome") == LOADED
    exprs = {stored_name(name): col("record")[name] for name in column_names}
    reject_exprs = {"table_name": lines_df.table_name, "line_text": lines_df.line_text}
    for name, expr in (reject_exprs | {"reason": rejection_reason()}).items():
        exprs[name] = when(~is_loaded, expr).otherwise(exprs.get(name))
    should_defer = col("outcome") == _DEFERRED
    target = (
        when(is_loaded, lines_df.table_name)
        .when(should_defer, _DEFERRED)
        .otherwise(REJECTED_LINES)
    )
    if _DEFERRED in exclusions:
        exprs |= {
            "_split": when(should_defer, lines_df.split),
            "_origin": lines_df.origin,
        }
    exprs |= {**stamps, SOURCE_FILE: col("file_id"), _TARGET: target}
    return lines_df.select(*(expr.alias(name) for name, expr in exprs.items()))
