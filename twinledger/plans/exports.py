"""Pre-load inspection of export files, using the tables of their headers and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinledger.operators import sheet_reports
from twinledger.operators.sheets import Sheets, parse_headers
from twinledger.plans.ingestion import append_extracts, describe_tables
from twinledger.sources.database import Warehouse
from twinledger.sources.dataset import Dataset
from twinledger.sources.schemas import EXPORT_FILES, EXPORT_LINES


def sanitize_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sanitized table and column name for each header field and flag collisions."""
    return sheet_reports.describe_header_columns(
        parse_headers(Dataset(spark, data_dir).table(EXPORT_FILES))
    )


def infer_export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each exported column."""
    return sheet_reports.infer_column_types(_read_sheets(spark, data_dir))


def ingest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded lines, rejected lines and values converted to null for each file."""
    return sheet_reports.build_load_report(_read_sheets(spark, data_dir))


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the subscription exports and the lines affected."""
    return sheet_reports.detect_schema_drift(_read_sheets(spark, data_dir))


def archive_feeds_as_text(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append both change feeds to raw string tables with audit columns, and profile the tables."""
    archive_db = Warehouse(spark, warehouse_dir).database("archive")
    feeds = Dataset(spark, data_dir).feeds
    append_extracts(
        {system.feed: feed_df for system, feed_df in feeds.items()}, archive_db
    )
    return describe_tables(archive_db)


def _read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    dataset = Dataset(spark, data_dir)
    return Sheets(dataset.table(EXPORT_FILES), dataset.table(EXPORT_LINES))
