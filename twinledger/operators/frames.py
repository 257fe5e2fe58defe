"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as labels a report must always include."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def aggregate_rows(
    rows: DataFrame, row_specs: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Aggregate ``rows`` in a single pass, returning one row per spec.

    Each spec maps output column names to aggregate expressions or constants.
    """
    structs = [
        struct(*(lit(value).alias(column) for column, value in spec.items()))
        for spec in row_specs
    ]
    return rows.agg(array(*structs).alias("report")).select(inline("report"))


def with_bucket(
    rows: DataFrame, name: str, value: Column, boundaries: Column, num_boundaries: int
) -> DataFrame:
    """Add bucket index column ``name``: the number of ascending ``boundaries`` <= ``value``.

    Uses a binary search with one projection per step so that it runs in generated code.
    """
    bucketed = rows.withColumns({name: lit(0), "_value": value, "_cuts": boundaries})
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = f"{name} + {1 << bit}"
        next_index = expr(
            f"if(get(_cuts, {candidate} - 1) <= _value, {candidate}, {name})"
        )
        bucketed = bucketed.withColumn(name, next_index)
    return bucketed.drop("_value", "_cuts")


def observe_counts(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts ``rows`` and sums any ``metrics`` during the next write."""
    observation = Observation()
    sums = [
        coalesce(F.sum(metric.cast("bigint")), lit(0)).alias(name)
        for name, metric in metrics.items()
    ]
    return rows.observe(observation, count("*").alias("rows"), *sums), observation
