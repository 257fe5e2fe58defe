"""Ingestion of exported sheets and manually maintained lookup tables into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from twinledger.functions.stamps import (
    DEFAULT_MODIFIED_BY,
    RAW_AUDIT_COLUMNS,
    local_now,
    raw_audit_columns,
)
from twinledger.model import BILLING, INTERNAL, SYSTEMS
from twinledger.operators.frames import (
    aggregate_rows,
    observe_counts,
    create_literal_df,
    union_by_name,
)
from twinledger.operators.sheets import as_text_table
from twinledger.session import run_concurrently
from twinledger.sources.database import Database, Transaction
from twinledger.sources.exports import PLAIN_CSV, ExportFormat
from twinledger.sources.loader import (
    FILE_VERDICTS,
    REJECTED_LINES,
    Loader,
    Tables,
    stored_name,
)
from twinledger.sources.lookups import build_default_lookup, read_lookup_csv
from twinledger.sources.schemas import LOOKUP_COLUMNS, build_string_schema

# Both raw tables include both systems' columns, so no data is lost if a file uses the other's names.
BUSINESS_COLUMNS = tuple(dict.fromkeys(INTERNAL.columns + BILLING.columns))


def subscription_tables(columns: Sequence[str] = BUSINESS_COLUMNS) -> Tables:
    return {system.export: columns for system in SYSTEMS}


def ingest_subscriptions(
    export_dir: str,
    database: Database,
    modified_by: str = DEFAULT_MODIFIED_BY,
    export_format: ExportFormat = PLAIN_CSV,
    columns: Sequence[str] = BUSINESS_COLUMNS,
) -> dict[str, int]:
    """Overwrite both raw subscription tables from a directory of CSV exports.

    A sheet with no loadable file is skipped with a warning and its table is left unchanged. Invalid
    lines and files are quarantined with a reason. Returns the number of rows loaded per table.
    """
    loader = Loader(export_dir, export_format, modified_by)
    with database.transaction() as transaction:
        return loader.load(transaction, subscription_tables(columns), replacing=True)


def load_all_sheets(
    export_dir: str,
    database: Database,
    modified_by: str = DEFAULT_MODIFIED_BY,
    export_format: ExportFormat = PLAIN_CSV,
    replacing: bool = False,
) -> dict[str, int]:
    """Append each sheet in a directory to its own all-string table, or overwrite if ``replacing``.

    Tables and columns are added as needed, atomically. Returns the inserted row count per table.
    """
    with database.transaction() as transaction:
        return Loader(export_dir, export_format, modified_by).load(
            transaction, replacing=replacing
        )


def append_extracts(
    extracts: Mapping[str, DataFrame],
    database: Database,
    modified_by: str = DEFAULT_MODIFIED_BY,
) -> dict[str, int]:
    """Append typed DataFrames from any source as strings, like :func:`load_all_sheets`."""
    audit_columns = raw_audit_columns(modified_by, local_now())
    outputs = {}
    observations = {}
    for table, extract_df in extracts.items():
        text_df = as_text_table(extract_df)
        output_df = text_df.toDF(*map(stored_name, text_df.columns)).withColumns(
            audit_columns
        )
        outputs[table], observations[table] = observe_counts(output_df)
    with database.transaction() as transaction:
        run_concurrently(
            database.spark,
            (partial(transaction.append, *item) for item in outputs.items()),
        )
    return {
        table: observation.get["rows"] for table, observation in observations.items()
    }


def load_lookups(
    spark: SparkSession, lookup_dir: str | None, database: Database
) -> None:
    """Overwrite the three lookup tables from ``<name>.csv`` files, or with the default entries."""
    with database.transaction() as transaction:
        write_lookups(spark, lookup_dir, transaction)


def write_lookups(
    spark: SparkSession, lookup_dir: str | None, transaction: Transaction
) -> None:
    """Like :func:`load_lookups`, in an open transaction. Raise ``ValueError`` on duplicate keys."""

    def write_lookup(name: str) -> None:
        if lookup_dir:
            transaction.replace(name, read_lookup_csv(spark, lookup_dir, name))
        else:
            transaction.replace(name, build_default_lookup(spark, name))

    run_concurrently(spark, (partial(write_lookup, name) for name in LOOKUP_COLUMNS))
    key_counts_df = (
        list_lookup_entries(transaction).groupBy("lookup", "lookup_key").count()
    )
    if duplicate := key_counts_df.filter(col("count") > 1).first():
        raise ValueError(
            f"{duplicate.lookup} lists {duplicate.lookup_key!r} more than once"
        )


def list_lookup_entries(lookups: Database | Transaction) -> DataFrame:
    """Union all lookups as ``lookup``, ``lookup_key``, ``lookup_value`` and any extra columns."""
    return union_by_name(
        lookups.read(name).select(
            lit(name).alias("lookup"),
            col(key).alias("lookup_key"),
            col(value).alias("lookup_value"),
            *extra_columns,
        )
        for name, (key, value, *extra_columns) in LOOKUP_COLUMNS.items()
    )


def read_raw_subscriptions(
    database: Database, columns: Sequence[str] = BUSINESS_COLUMNS
) -> DataFrame:
    """Union the existing raw subscription tables, tagging each row with its ``table_name``."""
    string_columns = ("table_name", *columns, "dw_id", "dw_modified_by")
    schema = f"{build_string_schema(*string_columns)}, dw_is_deleted boolean"
    empty_df = create_literal_df(database.spark, [], schema)
    tables = [
        database.read(system.export).withColumn("table_name", lit(system.export))
        for system in SYSTEMS
        if database.has(system.export)
    ]
    return union_by_name(tables or [empty_df]).select(*empty_df.columns)


def describe_tables(database: Database) -> DataFrame:
    """Return row, non-null and character counts for each source column of the loaded sheets."""
    schema = (
        "table_name string, column_name string, "
        "row_count bigint, filled_count bigint, total_chars bigint"
    )
    profiles = [create_literal_df(database.spark, [], schema)]
    for table in sorted(set(database.tables()) - {REJECTED_LINES, FILE_VERDICTS}):
        df = database.read(table).drop(*RAW_AUDIT_COLUMNS)
        column_metrics = [
            {
                "table_name": table,
                "column_name": column.removeprefix("_"),
                "row_count": count("*"),
                "filled_count": count(column),
                "total_chars": coalesce(F.sum(length(column)), lit(0)),
            }
            for column in df.columns
        ]
        profiles.append(aggregate_rows(df, column_metrics))
    return union_by_name(profiles)
