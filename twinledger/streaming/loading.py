"""Streaming jobs that append incoming data to the raw and staging layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinledger.functions.times import to_utc
from twinledger.model import BILLING
from twinledger.operators.frames import union_by_name
from twinledger.operators.sheets import LOADED, Sheets
from twinledger.operators.staging import BILLING_FIELDS, standardize_billing
from twinledger.sources.database import Transaction
from twinledger.sources.schemas import EXPORT_FILES, EXPORT_LINES
from twinledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_deduplicated,
)

EXPORT_INGEST = "export_ingest"
LOADED_ROWS = "loaded_rows"
REJECTED_LINES = "rejected_lines"
STAGED_CHANGES = "staged_billing_changes"


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest valid export lines, partitioned by table name, and quarantine rejected lines.

    Returns every line processed so far with its outcome and, if it was loaded, its cells.
    """
    job = StreamJob(spark, data_dir, warehouse_dir, EXPORT_INGEST, pace)
    common_cols = ("line_id", "file_id", "table_name", "outcome")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Reload the export file list for each batch to pick up newly registered files.
        sheets = Sheets(job.data.table(EXPORT_FILES), batch_df)
        outcomes = sheets.outcomes()
        is_loaded = col("outcome") == LOADED
        loaded = outcomes.filter(is_loaded).select(
            *common_cols, "columns", sheets.cells().alias("cells")
        )
        transaction.extend(LOADED_ROWS, loaded, partition_by=["table_name"])
        transaction.extend(
            REJECTED_LINES,
            outcomes.filter(~is_loaded).select(*common_cols, "line_text"),
        )

    job.run(job.read(EXPORT_LINES), process_batch)
    return union_by_name(map(job.database.read, (LOADED_ROWS, REJECTED_LINES))).select(
        *common_cols, "cells"
    )


def stream_stage_billing_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Standardize, deduplicate and append billing changes, partitioned by load date."""
    job = StreamJob(spark, data_dir, warehouse_dir, STAGED_CHANGES, pace)
    staged = standardize_billing(job.read(BILLING.feed), job.data.vocabulary).select(
        "change_id",
        "user_id",
        *BILLING_FIELDS,
        to_utc(col("changed_at")).alias("changed_timestamp"),
        col("received_at").cast("date").alias("load_date"),
        "is_deleted",
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_deduplicated(
            transaction, STAGED_CHANGES, batch_df, ["change_id"], "load_date"
        )

    job.run(staged, process_batch)
    return job.database.read(STAGED_CHANGES)
