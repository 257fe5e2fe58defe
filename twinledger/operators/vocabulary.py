"""Map values using manually maintained lookup tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from twinledger.functions.columns import collection_literal

OTHER_PLANS = "OTHER"
MAX_INLINE_ENTRIES = 100

TableOrReader = DataFrame | Callable[[], DataFrame]


class Lookup:
    """A table that maps each ``key`` to one ``value``. Keys match exactly; unknown keys give null.

    A small lookup is inlined as a map literal, which needs no join and is pruned from the plan if
    unused. A larger one is joined, and Spark broadcasts it if its size allows. In both cases,
    duplicate keys raise a ``ValueError``.
    """

    def __init__(self, table: DataFrame, key: str, value: str):
        self._key = key
        self._table = (
            table.select(key, value).toDF("_key", "_value").dropna(subset="_key")
        )

    def translate(self, rows: DataFrame, column: str, target: str) -> DataFrame:
        """Look up ``column`` and put its value in ``target``, which may be the same column."""
        if self._literal is not None:
            return rows.withColumn(target, self._literal[col(column)])
        joined_df = rows.join(self._table, col(column) == col("_key"), "left")
        return joined_df.withColumn(target, col("_value")).drop("_key", "_value")

    def unknown(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is non-null and has no mapping in the lookup."""
        mapped_df = self.translate(rows, column, "_known")
        return mapped_df.filter(col(column).isNotNull() & col("_known").isNull()).drop(
            "_known"
        )

    @cached_property
    def _literal(self) -> Column | None:
        entries = self._table.take(MAX_INLINE_ENTRIES + 1)
        is_large = len(entries) > MAX_INLINE_ENTRIES
        if is_large:
            most_common = (
                self._table.groupBy("_key").count().orderBy(desc("count")).take(1)
            )
        else:
            most_common = Counter(key for key, _ in entries).most_common(1)
        for key, count in most_common:
            if count > 1:
                raise ValueError(
                    f"the lookup of {self._key} lists {key!r} more than once"
                )
        return (
            None
            if is_large
            else collection_literal(dict(entries), "map<string, string>")
        )


class Vocabulary:
    """Mappings from each system's plans and statuses to their standard values.

    Either table may be given as a function that reads it, which is called only if it is needed.
    """

    def __init__(self, plan_mapping: TableOrReader, status_mapping: TableOrReader):
        self._plan_mapping = plan_mapping
        self._status_mapping = status_mapping

    @cached_property
    def statuses(self) -> Lookup:
        return Lookup(
            _resolve_table(self._status_mapping), "original_status", "mapped_status"
        )

    @cached_property
    def billing_plans(self) -> Lookup:
        return Lookup(
            _resolve_table(self._plan_mapping), "billing_plan", "internal_plan"
        )

    @cached_property
    def internal_plans(self) -> Lookup:
        plans = _resolve_table(self._plan_mapping).select("internal_plan").distinct()
        return Lookup(plans, "internal_plan", "internal_plan")

    def map_status(self, rows: DataFrame) -> DataFrame:
        """Replace ``status`` with its standard value."""
        return self.statuses.translate(rows, "status", "status")

    def map_plan(self, rows: DataFrame) -> DataFrame:
        """Add ``plan``, the app's code for the provider's ``plan_name``."""
        return self.billing_plans.translate(rows, "plan_name", "plan")

    def group_plan(self, rows: DataFrame) -> DataFrame:
        """Add ``plan_group``: ``plan`` if it is a standard plan, else ``OTHER``."""
        mapped_df = self.internal_plans.translate(rows, "plan", "plan_group")
        return mapped_df.fillna({"plan_group": OTHER_PLANS})


def _resolve_table(table: TableOrReader) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()
