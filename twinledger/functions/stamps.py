"""Audit columns (``dw_*``) recording who loaded a row and when. ``*_myt`` timestamps are UTC+8."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, current_user, expr, lit

from twinledger.functions.times import timestamp_literal, to_utc
from twinledger.model import LOCAL_OFFSET_HOURS

SOURCE_WRITE_TIME = "dw_source_write_timestamp_myt"
SOURCE_FILE = "dw_source_file"
RAW_AUDIT_COLUMNS = (
    "dw_id",
    "dw_modified_by",
    "dw_modified_timestamp_myt",
    "dw_extract_timestamp_myt",
    SOURCE_WRITE_TIME,
    "dw_is_deleted",
    SOURCE_FILE,
)
DEFAULT_MODIFIED_BY = "job"


def local_now() -> datetime:
    """Return the current UTC+8 time as a naive datetime."""
    return datetime.now(timezone(timedelta(hours=LOCAL_OFFSET_HOURS))).replace(
        tzinfo=None
    )


def raw_audit_columns(modified_by: str, extracted_at: datetime) -> dict[str, Column]:
    """Return audit columns for raw rows whose source was opened at ``extracted_at``."""
    now = timestamp_literal(local_now())
    return {
        "dw_id": expr("uuid()"),
        "dw_modified_by": lit(modified_by),
        "dw_modified_timestamp_myt": now,
        "dw_extract_timestamp_myt": timestamp_literal(extracted_at),
        SOURCE_WRITE_TIME: now,
        "dw_is_deleted": lit(False),
    }


def staging_audit_columns() -> dict[str, Column]:
    """Return staging audit columns, recording the current user and ``user_id`` as the source id."""
    now = timestamp_literal(local_now())
    return {
        "dw_id": expr("uuid()"),
        "dw_modified_by": current_user(),
        "dw_modified_timestamp_myt": now,
        "dw_write_timestamp_myt": now,
        "dw_source_id": col("user_id"),
        "dw_is_deleted": lit(False),
    }


def core_audit_columns() -> dict[str, Column]:
    """Return the staging audit columns plus the UTC snapshot date."""
    columns = staging_audit_columns()
    return {
        **columns,
        "dw_snapshot_date": to_utc(columns["dw_write_timestamp_myt"]).cast("date"),
    }
