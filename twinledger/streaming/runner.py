"""Run streaming queries that write to a database with exactly-once semantics.

These jobs do not set a watermark, because changes that arrive days late must still be processed.
Replayed changes are instead deduplicated against a date-partitioned table, and each micro-batch
reads only the partitions for its own dates. This avoids keeping every change in the state store.

Lookup tables are read when a stream starts. Restart the stream after changing them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from twinledger.model import SYSTEMS, System
from twinledger.operators.sketches import build_key_prefilter
from twinledger.session import default_settings
from twinledger.sources.database import Transaction, Warehouse
from twinledger.sources.dataset import Dataset
from twinledger.sources.scratch import materialize, scratch_scope

_CHECKPOINT = "_checkpoint"
_LAST_BATCH = "last_batch"
# Per-subscriber state outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available data and then stops. With an ``interval`` such as
    ``"1 minute"`` it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming job's input dataset and the database that stores its tables and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        name: str,
        pace: Pace,
    ):
        self.data = Dataset(spark, data_dir)
        self.database = Warehouse(spark, warehouse_dir).database(name)
        self._pace = pace

    def read(self, table: str) -> DataFrame:
        return self.data.stream(table, self._pace.files_per_batch)

    def read_feeds(self) -> dict[System, DataFrame]:
        return {system: self.read(system.feed) for system in SYSTEMS}

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
    ) -> None:
        """Run ``process_batch`` on each micro-batch, committing its writes and batch ID atomically."""
        has_committed = self.database.progress(_LAST_BATCH) is not None
        if has_committed and not self.database.folder.exists(_CHECKPOINT):
            # Batch IDs would restart at zero, so new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{self.database.folder.path} has lost its {_CHECKPOINT}"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.database.progress(_LAST_BATCH, -1):
                # Already committed before a restart, but it must still run so Spark saves its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(), self.database.transaction() as transaction:
                process_batch(transaction, batch_df)
                transaction.record(_LAST_BATCH, batch_id)

        interval = self._pace.interval
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", self.database.folder.child(_CHECKPOINT))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(commit_batch)
        )
        # A query copies the session's settings when it starts.
        with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
            query = writer.start()
        query.awaitTermination()
        if not self.database.tables():
            # No data has arrived yet, so initialize the tables from an empty batch.
            with scratch_scope(), self.database.transaction() as transaction:
                process_batch(
                    transaction,
                    stream_df.sparkSession.createDataFrame([], stream_df.schema),
                )


def append_deduplicated(
    transaction: Transaction,
    table: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Deduplicate the batch, then append and return the changes not already in ``table``.

    ``keys`` must include ``change_id``, and rows with the same keys must be identical. The table
    is partitioned by ``date_col``. The check for replayed changes is limited to the batch's date
    partitions and its range of change IDs.
    """
    new_rows = batch_df.distinct()
    if table in transaction.tables:
        partition_dates, min_change_id, max_change_id = batch_df.agg(
            collect_set(date_col), F.min("change_id"), F.max("change_id")
        ).first()
        existing_keys = transaction.read_partitions(
            table, date_col, partition_dates
        ).select(*keys)
        existing_keys = existing_keys.filter(
            col("change_id").between(min_change_id, max_change_id)
        )
        existing_keys = build_key_prefilter(batch_df.select(*keys))(existing_keys)
        new_rows = new_rows.join(existing_keys, list(keys), "left_anti").select(
            *batch_df.columns
        )
    new_rows = materialize(new_rows)
    # Rebalance to write fewer files per date and split partitions that are too large for one task.
    transaction.extend(
        table, new_rows.hint("rebalance", date_col), partition_by=[date_col]
    )
    return new_rows
