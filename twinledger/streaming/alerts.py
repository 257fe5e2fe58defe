"""Streaming jobs that raise alerts and update them when late-arriving changes affect the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence, xxhash64

from twinledger.functions.times import seconds, time_bucket
from twinledger.model import DOUBLE_WRITE_SECONDS, INTERNAL, TOLERANCE_SECONDS
from twinledger.operators import sync
from twinledger.operators.frames import union_by_name
from twinledger.operators.skew import split_join
from twinledger.sources.database import Snapshot, Transaction
from twinledger.sources.keyed import KeyedTable
from twinledger.sources.scratch import materialize
from twinledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_deduplicated,
)

ACTIVATION_SLA = "activation_sla"
ACTIVE_EVENTS = "active_events"
BREACH_ALERTS = "breach_alerts"
BURSTS = "double_write_bursts"
WRITES = "writes"
WRITE_RUNS = "write_runs"


def stream_activation_sla(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Match each payment to the nearest activation within the tolerance, and alert if none matches.

    A payment is evaluated on arrival and re-evaluated whenever an activation with a nearby event
    time arrives. Its alert is removed once a matching activation is found.
    """
    job = StreamJob(spark, data_dir, warehouse_dir, ACTIVATION_SLA, pace)
    sla_table = KeyedTable(job.database, ACTIVATION_SLA, ["change_id"])
    alerts_table = KeyedTable(job.database, BREACH_ALERTS, ["change_id"])

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        keys = ["is_payment", "change_id"]
        new_events = append_deduplicated(
            transaction, ACTIVE_EVENTS, batch_df, keys, "change_date"
        )
        if sla_table.exists():
            results = _evaluate_affected_payments(
                new_events, job.database.snapshot(), tolerance_seconds
            )
        else:
            results = sync.match_activations(new_events, tolerance_seconds)
        upserted = sla_table.upsert(transaction, results)
        alert_updates = [upserted.filter("breached")]
        if alerts_table.exists():
            within_sla = upserted.filter(~col("breached"))
            open_alerts = alerts_table.read_for(within_sla.select("change_id"))
            alert_updates.append(within_sla.join(open_alerts, "change_id", "left_semi"))
        alerts_table.upsert(
            transaction, union_by_name(alert_updates), remove_where=~col("breached")
        )

    events = sync.active_events(job.read_feeds(), job.data.vocabulary)
    job.run(
        events.withColumn("change_date", col("changed_at").cast("date")), process_batch
    )
    return sla_table.read()


def stream_double_write_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_seconds: int = DOUBLE_WRITE_SECONDS,
) -> DataFrame:
    """Detect bursts in which the app writes the same record repeatedly within seconds.

    Single writes are also stored, since a late change may extend one or merge two bursts.
    """
    job = StreamJob(spark, data_dir, warehouse_dir, BURSTS, pace)
    runs_table = KeyedTable(
        job.database, WRITE_RUNS, ["first_change_id"], order_by=["last_date"]
    )
    bursts_table = KeyedTable(job.database, BURSTS, ["first_change_id"])

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_writes = append_deduplicated(
            transaction, WRITES, batch_df, ["change_id"], "load_date"
        )
        run_updates = _merge_write_runs(
            sync.to_single_write_runs(new_writes), runs_table, gap_seconds
        )
        upserted = runs_table.upsert(
            transaction, run_updates, remove_where=col("absorbed")
        )
        burst_updates = upserted.filter(col("writes") > 1)
        bursts_table.upsert(transaction, burst_updates, remove_where=col("absorbed"))

    writes = job.read(INTERNAL.feed).filter(
        ~col("is_deleted") & col("user_id").isNotNull()
    )
    load_date = col("received_at").cast("date").alias("load_date")
    job.run(
        writes.select("change_id", *sync.RECORD_COLUMNS, "changed_at", load_date),
        process_batch,
    )
    return bursts_table.read().select(
        "first_change_id", "user_id", "first_at", "last_at", "writes"
    )


def _evaluate_affected_payments(
    new_events: DataFrame, snapshot: Snapshot, tolerance_seconds: int
) -> DataFrame:
    """Evaluate the activation SLA for new payments and for stored payments near a new event.

    Events are grouped into time buckets as wide as the tolerance. An event affects payments at
    most one bucket away, and those payments can match activations one bucket further out.
    """
    changed_at = col("changed_at")
    bucket_seconds = max(tolerance_seconds, 1)

    def build_join_key(offset: Column | int) -> Column:
        return concat_ws(
            ":", time_bucket(changed_at, bucket_seconds) + offset, "user_id"
        ).alias("place")

    search_buckets = (
        new_events.withColumn("step", explode(sequence(lit(-2), lit(2))))
        .groupBy(build_join_key(col("step")))
        .agg((F.min(F.abs("step")) <= 1).alias("is_affected"))
    )
    margin = seconds(3 * bucket_seconds)
    date_expr = explode(
        sequence((changed_at - margin).cast("date"), (changed_at + margin).cast("date"))
    )
    partition_dates = [
        date for (date,) in new_events.select(date_expr).distinct().collect()
    ]
    stored = snapshot.read_partitions(ACTIVE_EVENTS, "change_date", partition_dates)
    nearby = split_join(
        stored.select("*", build_join_key(0)), search_buckets, "place", "inner"
    ).drop("place")
    events = materialize(
        union_by_name([new_events.withColumn("is_affected", lit(True)), nearby])
    )
    candidate_events = events.filter(col("is_affected") | ~col("is_payment"))
    return sync.match_activations(candidate_events, tolerance_seconds)


def _merge_write_runs(
    new_runs: DataFrame, runs_table: KeyedTable, gap_seconds: int
) -> DataFrame:
    """Return new and extended write runs, plus superseded stored runs flagged as ``absorbed``."""
    metadata_cols = {"last_date": col("last_at").cast("date"), "absorbed": lit(False)}
    if not runs_table.exists():
        return sync.merge_runs(new_runs, gap_seconds).withColumns(metadata_cols)

    min_date = (F.min("first_at") - seconds(gap_seconds)).cast("date")
    recent_runs = runs_table.read(
        within=col("last_date") >= lit(new_runs.agg(min_date).first()[0])
    )
    record_hash = xxhash64(*sync.RECORD_COLUMNS).alias("record")
    new_hashes = new_runs.select(record_hash).distinct()
    matched = split_join(
        recent_runs.select(*new_runs.columns, record_hash),
        new_hashes,
        "record",
        "left_semi",
    )
    candidate_runs = materialize(matched.drop("record"))
    merged = materialize(
        sync.merge_runs(union_by_name([new_runs, candidate_runs]), gap_seconds)
    )
    superseded = candidate_runs.join(
        merged, "first_change_id", "left_anti"
    ).withColumns(metadata_cols)
    changed = merged.join(candidate_runs, ["first_change_id", "writes"], "left_anti")
    return union_by_name(
        [
            changed.withColumns(metadata_cols),
            superseded.withColumn("absorbed", lit(True)),
        ]
    )
