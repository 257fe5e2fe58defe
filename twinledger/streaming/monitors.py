"""Streaming jobs that maintain hourly data quality and latency metrics for both feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, length, lit, window

from twinledger.functions.columns import any_of, is_true
from twinledger.functions.times import MICROS_PER_SECOND, is_unreadable, micros_between
from twinledger.model import TOLERANCE_SECONDS, System
from twinledger.operators.checks import ID_LENGTH
from twinledger.operators.frames import union_by_name
from twinledger.sources.database import Transaction
from twinledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    append_deduplicated,
)

HOURLY_CHECKS = "hourly_feed_checks"
LATE_ARRIVALS = "late_arrivals"
COUNTED_CHANGES = "counted_changes"
_FAILURE_COUNT_COLUMNS = (
    "null_ids",
    "long_ids",
    "bad_plans",
    "bad_statuses",
    "bad_times",
)


def stream_raw_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count changes with invalid IDs, values or timestamps, by feed and arrival hour."""

    def build_columns(system: System) -> list[Column]:
        failure_conditions = (
            F.col(system.id).isNull(),
            is_true(length(system.id) > ID_LENGTH),
            ~is_true(F.col(system.plan).isin(*system.plans)),
            ~is_true(F.col("status").isin(*system.statuses)),
            any_of(map(is_unreadable, system.time_columns)),
        )
        flags = (
            col.alias(name)
            for col, name in zip(
                failure_conditions, _FAILURE_COUNT_COLUMNS, strict=True
            )
        )
        return [F.col("received_at"), *flags]

    def count_changes(changes: DataFrame) -> DataFrame:
        hour_start = window("received_at", "1 hour").start.alias("hour_start")
        return changes.groupBy("source", hour_start).agg(
            count("*").alias("changes"),
            *(count_if(name).alias(name) for name in _FAILURE_COUNT_COLUMNS),
            count_if(any_of(map(F.col, _FAILURE_COUNT_COLUMNS))).alias(
                "failed_changes"
            ),
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("changes", *_FAILURE_COUNT_COLUMNS, "failed_changes")
        ]
        return counts.groupBy("source", "hour_start").agg(*sums)

    job = StreamJob(spark, data_dir, warehouse_dir, HOURLY_CHECKS, pace)
    return _maintain_counts(
        job, HOURLY_CHECKS, build_columns, count_changes, merge_counts
    )


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    tolerance_seconds: int = TOLERANCE_SECONDS,
) -> DataFrame:
    """Count changes whose arrival lag exceeds the tolerance, in six-hour windows sliding hourly."""

    def build_columns(system: System) -> list[Column]:
        lag = micros_between(F.col("changed_at"), F.col("received_at"))
        return [F.col("changed_at"), lag.alias("lag_us")]

    def count_changes(changes: DataFrame) -> DataFrame:
        # Pre-aggregate by hour to avoid expanding every change into six sliding windows.
        lag = F.col("lag_us")
        hourly_counts = changes.groupBy(
            "source", window("changed_at", "1 hour").start.alias("hour")
        ).agg(
            count("*").alias("changes"),
            count_if(lag > tolerance_seconds * MICROS_PER_SECOND).alias("late_changes"),
            count_if(lag < 0).alias("skewed_changes"),
            F.max(lag).alias("max_lag_us"),
        )
        return hourly_counts.withColumn(
            "window_start", window("hour", "6 hours", "1 hour").start
        )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("source", "window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("changes", "late_changes", "skewed_changes")
            ),
            F.max("max_lag_us").alias("max_lag_us"),
        )

    job = StreamJob(spark, data_dir, warehouse_dir, LATE_ARRIVALS, pace)
    return _maintain_counts(
        job, LATE_ARRIVALS, build_columns, count_changes, merge_counts
    )


def _maintain_counts(
    job: StreamJob,
    table: str,
    build_columns: Callable[[System], list[Column]],
    count_changes: Callable[[DataFrame], DataFrame],
    merge_counts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate and count new changes from both feeds, and merge the counts into ``table``."""
    changes = union_by_name(
        feed.select(
            lit(system.name).alias("source"),
            "change_id",
            F.col("received_at").cast("date").alias("load_date"),
            *build_columns(system),
        )
        for system, feed in job.read_feeds().items()
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        keys = ["source", "change_id"]
        counts = [
            count_changes(
                append_deduplicated(
                    transaction, COUNTED_CHANGES, batch_df, keys, "load_date"
                )
            )
        ]
        if job.database.has(table):
            counts.append(job.database.read(table))
        transaction.replace(table, merge_counts(union_by_name(counts)))

    job.run(changes, process_batch)
    return job.database.read(table)
