"""Stage each system's rows in a common schema: the app's names, standard values and UTC times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, struct

from twinledger.functions.stamps import SOURCE_WRITE_TIME
from twinledger.functions.times import timestamp_literal, parse_timestamp, to_utc
from twinledger.model import (
    BILLING,
    INTERNAL,
    OPEN_END_DATE,
    OPEN_END_UTC,
    STATE_COLUMNS,
)
from twinledger.operators.skew import salted_join
from twinledger.operators.vocabulary import Vocabulary

# Deduplication keeps each user's greatest raw row by these columns; nulls sort above any string.
PRECEDENCE_COLUMNS = ("last_updated", *STATE_COLUMNS)
INTERNAL_FIELDS = (*STATE_COLUMNS, "last_updated_timestamp")
BILLING_TIMES = tuple(f"{column}_timestamp" for column in BILLING.time_columns)
BILLING_FIELDS = ("plan", "status", *BILLING_TIMES)
# The number of unparseable time values in the raw rows that produced a staged row.
UNREADABLE_TIMES = "unreadable_times"


def precedence_fields() -> dict[str, str]:
    """Return the SQL expressions that rank a user's raw rows, most significant first."""
    fields = {}
    for column in PRECEDENCE_COLUMNS:
        fields |= {f"{column}_is_null": f"{column} IS NULL", column: column}
    return fields


def precedence(*extra_columns: str) -> Column:
    """Build the struct sort key of a raw internal row. Deduplication keeps the maximum."""
    fields = [f"{field} AS {name}" for name, field in precedence_fields().items()]
    return expr(f"struct({', '.join([*fields, *extra_columns])})")


def recency() -> Column:
    """Build the struct sort key of a standardized billing row: nulls first, latest period last."""
    return struct(*BILLING_TIMES, "status", "plan")


def deduplicate_internal(raw_df: DataFrame, *sum_columns: str) -> DataFrame:
    """Return each user's latest raw row, with a duplicate flag. Null ids count as one user.

    This uses an aggregate rather than a ranking window, so partial aggregation reduces a hot id to
    one row per task before the shuffle. The ``sum_columns`` are summed over all of a user's rows.
    """
    extra_columns = _source_write_time_columns(raw_df)
    users = raw_df.groupBy("user_id").agg(
        F.max(precedence(*extra_columns)).alias("kept"),
        count("*").alias("row_count"),
        *(F.sum(column).alias(column) for column in sum_columns),
    )
    return users.selectExpr(
        "user_id",
        *(
            f"kept.{column}"
            for column in (*STATE_COLUMNS, "last_updated", *extra_columns)
        ),
        "user_id IS NOT NULL AND row_count > 1 AS is_duplicated",
        *sum_columns,
    )


def standardize_internal(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Standardize the app's rows one by one; other columns pass through. Works on streams."""
    standardized_columns = {
        "end_date": coalesce("end_date", lit(OPEN_END_DATE)),
        "last_updated_timestamp": to_utc(parse_timestamp("last_updated")),
    }
    return vocabulary.map_status(df).withColumns(standardized_columns)


def standardize_billing(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Standardize the provider's rows one by one; other columns pass through. Works on streams."""
    return _standardize_billing_values(_with_utc_times(df), vocabulary)


def stage_internal(raw_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the app's staging table, with one standardized row per user."""
    unparseable_count = _count_unreadable_times(
        {column: parse_timestamp(column) for column in INTERNAL.time_columns}
    )
    latest_df = deduplicate_internal(
        raw_df.withColumn(UNREADABLE_TIMES, unparseable_count), UNREADABLE_TIMES
    )
    return standardize_internal(latest_df, vocabulary).select(
        "user_id",
        *INTERNAL_FIELDS,
        "is_duplicated",
        UNREADABLE_TIMES,
        *_source_write_time_columns(raw_df),
    )


def count_duplicate_customers(raw_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each customer id that has more than one raw billing row."""
    return raw_df.groupBy("customer_id").count().filter(col("count") > 1)


def stage_billing(
    raw_df: DataFrame,
    vocabulary: Vocabulary,
    duplicate_counts: DataFrame,
    skewed_keys: Sequence | None = None,
) -> DataFrame:
    """Build the provider's staging table: standardize every raw row and flag duplicate ids."""
    parsed_df = _with_utc_times(
        salted_join(raw_df, duplicate_counts, "customer_id", "left", skewed_keys)
    )
    parsed_times = dict(zip(BILLING.time_columns, map(col, BILLING_TIMES), strict=True))
    checked_df = parsed_df.withColumn(
        UNREADABLE_TIMES, _count_unreadable_times(parsed_times)
    )
    return _standardize_billing_values(checked_df, vocabulary).select(
        "user_id",
        *BILLING_FIELDS,
        col("count").isNotNull().alias("is_duplicated"),
        UNREADABLE_TIMES,
        *_source_write_time_columns(raw_df),
    )


def deduplicate_billing(billing_df: DataFrame) -> DataFrame:
    """Return each customer's latest period from standardized rows, with a duplicate flag.

    Rows with a null id are dropped.
    """
    customers = (
        billing_df.filter(col("user_id").isNotNull())
        .select("user_id", recency().alias("period"))
        .groupBy("user_id")
        .agg(F.max("period").alias("period"), (count("*") > 1).alias("is_duplicated"))
    )
    return customers.selectExpr(
        "user_id", *(f"period.{field}" for field in BILLING_FIELDS), "is_duplicated"
    )


def _source_write_time_columns(raw_df: DataFrame) -> list[str]:
    return [SOURCE_WRITE_TIME] if SOURCE_WRITE_TIME in raw_df.columns else []


def _with_utc_times(billing_df: DataFrame) -> DataFrame:
    column_pairs = zip(BILLING_TIMES, BILLING.time_columns, strict=True)
    return billing_df.withColumns(
        {target: to_utc(parse_timestamp(source)) for target, source in column_pairs}
    )


def _standardize_billing_values(
    parsed_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    canceled_at = coalesce("canceled_at_timestamp", timestamp_literal(OPEN_END_UTC))
    mapped_df = vocabulary.map_plan(vocabulary.map_status(parsed_df))
    return mapped_df.withColumns(
        {"user_id": col("customer_id"), "canceled_at_timestamp": canceled_at}
    )


def _count_unreadable_times(parsed_times: Mapping[str, Column]) -> Column:
    return sum(
        (isnotnull(source) & parsed.isNull()).cast("bigint")
        for source, parsed in parsed_times.items()
    )
