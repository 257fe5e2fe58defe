"""Streaming jobs that maintain one current row per subscriber.

The state store holds the latest change for each ID, including deletes, so an out-of-order change
cannot overwrite a newer one or restore a deleted record. Only IDs in the micro-batch are written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from twinledger.model import BILLING, SYSTEMS
from twinledger.operators.changes import get_latest_changes
from twinledger.operators.history import (
    agreement_state,
    get_latest_updates,
    extract_status_updates,
)
from twinledger.sources.keyed import KeyedTable
from twinledger.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

BILLING_STATE = "current_billing_state"
LIVE_RECONCILIATION = "live_reconciliation"


def stream_current_billing_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's latest record from the billing feed into a current-state table."""
    job = StreamJob(spark, data_dir, warehouse_dir, BILLING_STATE, pace)
    table = KeyedTable(job.database, BILLING_STATE, [BILLING.id])
    latest_changes = get_latest_changes(job.read(BILLING.feed), BILLING)
    job.run(latest_changes, partial(table.upsert, remove_where=F.col("is_deleted")))
    return table.read().select(*BILLING.columns, "change_id", "changed_at")


def stream_live_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each user's reconciliation state as changes arrive on either feed."""
    job = StreamJob(spark, data_dir, warehouse_dir, LIVE_RECONCILIATION, pace)
    table = KeyedTable(job.database, LIVE_RECONCILIATION, ["user_id"])
    updates = extract_status_updates(job.read_feeds(), job.data.vocabulary)
    system_cols = {system.name: F.col(system.name) for system in SYSTEMS}
    results = get_latest_updates(updates.filter(F.col("user_id").isNotNull())).select(
        "user_id",
        *(
            when(col["is_live"], col["change_id"]).alias(f"{name}_change_id")
            for name, col in system_cols.items()
        ),
        *(col["status"].alias(f"{name}_status") for name, col in system_cols.items()),
        agreement_state(*system_cols.values()).alias("state"),
    )
    job.run(results, partial(table.upsert, remove_where=F.col("state").isNull()))
    return table.read()
