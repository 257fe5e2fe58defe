"""Profile the raw exports: column statistics, unmapped values and inconsistent records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from twinledger.functions.columns import labels_where
from twinledger.functions.text import strip
from twinledger.functions.times import parse_timestamp
from twinledger.model import BILLING, CANCELED, INTERNAL, OPEN_END_DATE, System
from twinledger.operators.frames import union_by_name
from twinledger.operators.skew import split_join
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

_RAW_VALUE_KEY = ("source", "field", "raw_value")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, lengths and the most common value for every string column.

    Each column is scanned and aggregated separately, so a task holds only a partition of one
    column's distinct values. Materialize a table first if it is expensive to compute or not stored
    in a columnar format.
    """
    return union_by_name(
        _profile_column(df, table_name, column)
        for table_name, df in tables.items()
        for column in df.columns
    )


def count_unmapped_values(
    exports: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Count rows and users for each raw plan or status value missing from the lookups."""
    return (
        _find_unmapped_cells(exports, vocabulary)
        .groupBy(*_RAW_VALUE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def suggest_mappings(
    exports: Mapping[System, DataFrame], users_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Suggest a standard value for each unmapped raw value by plurality vote.

    Each compared user in ``users_df`` who has the raw value casts one vote, for their standardized
    value in the other system.
    """
    unmapped_df = materialize(_find_unmapped_cells(exports, vocabulary).distinct())
    standardized_df = vocabulary.internal_plans.translate(
        users_df, "internal_plan", "internal_plan"
    ).select(
        "user_id", "internal_plan", "internal_status", "billing_plan", "billing_status"
    )
    votes = [
        when(
            (col("source") == system.name) & (col("field") == field),
            col(f"{other_system.name}_{field}"),
        )
        for system, other_system in ((INTERNAL, BILLING), (BILLING, INTERNAL))
        for field in ("plan", "status")
    ]
    vote_counts_df = (
        split_join(unmapped_df, standardized_df, "user_id", "left")
        .withColumn("vote", coalesce(*votes))
        .groupBy(*_RAW_VALUE_KEY, "vote")
        .agg(F.count("vote").alias("votes"))
    )
    return vote_counts_df.groupBy(*_RAW_VALUE_KEY).agg(
        F.min(struct(-col("votes"), "vote"))["vote"].alias("suggestion"),
        F.max("votes").alias("support"),
        F.sum("votes").alias("voters"),
        try_divide(F.max("votes"), F.sum("votes")).alias("confidence"),
    )


def find_inconsistent_records(
    exports: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    """Count records whose own dates and status are inconsistent, per source, id and rule."""
    violations_df = union_by_name(
        vocabulary.map_status(df).select(
            lit(system.name).alias("source"),
            col(system.id).alias("user_id"),
            explode(labels_where(_consistency_rules(system))).alias("rule"),
        )
        for system, df in exports.items()
    )
    return (
        violations_df.filter(col("rule").isNotNull())
        .groupBy("source", "user_id", "rule")
        .agg(F.count("*").alias("row_count"))
    )


def _profile_column(df: DataFrame, table_name: str, column: str) -> DataFrame:
    value, count = col("value"), col("count")
    most_common = F.min(when(value.isNotNull(), struct(-count, value)))
    frequencies_df = df.select(col(column).alias("value")).groupBy("value").count()
    # Add the names as literals: with grouping keys, min over a struct would sort all values.
    profile_df = frequencies_df.agg(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.sum(when(strip(value) == "", count)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_common["value"].alias("top_value"),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
    )
    return profile_df.fillna(
        0, [name for name in profile_df.columns if name.endswith("_count")]
    )


def _consistency_rules(system: System) -> dict[str, Column]:
    start = parse_timestamp(system.start)
    is_canceled = col("status") == CANCELED
    rules = {"end_before_start": parse_timestamp(system.end) < start}
    if system == INTERNAL:
        is_open = col("end_date").isNull() | (col("end_date") == OPEN_END_DATE)
    else:
        is_open = col("canceled_at").isNull()
        rules["canceled_before_start"] = parse_timestamp("canceled_at") < start
    return {**rules, "canceled_without_date": is_canceled & is_open}


def _find_unmapped_cells(
    exports: Mapping[System, DataFrame], vocabulary: Vocabulary
) -> DataFrame:
    plan_lookups = {
        INTERNAL: vocabulary.internal_plans,
        BILLING: vocabulary.billing_plans,
    }
    return union_by_name(
        lookup.unknown(df, column).select(
            lit(system.name).alias("source"),
            lit(field).alias("field"),
            col(column).alias("raw_value"),
            col(system.id).alias("user_id"),
        )
        for system, df in exports.items()
        for field, column, lookup in (
            ("plan", system.plan, plan_lookups[system]),
            ("status", "status", vocabulary.statuses),
        )
    )
