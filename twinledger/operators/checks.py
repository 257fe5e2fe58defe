"""Declarative column-level data quality checks, with quarantine for invalid rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
)

from twinledger.functions.columns import any_of, is_true, matching_labels
from twinledger.functions.times import is_unreadable
from twinledger.model import BILLING, INTERNAL, System
from twinledger.operators.frames import aggregate_rows, union_by_name

ID_LENGTH = 5
DATE_LENGTH = len("yyyy-MM-dd")
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column. By default, each flagged row counts as one failure."""

    name: ClassVar[str]
    # Minimum number of flagged rows sharing a value for that value to count as a violation.
    min_rows: ClassVar[int] = 1
    column: str

    @abstractmethod
    def suspects(self) -> Column:
        """Return a predicate that flags rows as potential violations."""


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that counts failures by distinct value rather than by row."""


@dataclass(frozen=True)
class NotNull(Check):
    name: ClassVar[str] = "not_null"

    def suspects(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Length(Check):
    """Check that values are between ``shortest`` and ``longest`` code points long, inclusive."""

    name: ClassVar[str] = "length"
    longest: int
    shortest: int = 0

    def suspects(self) -> Column:
        return ~length(self.column).between(self.shortest, self.longest)


@dataclass(frozen=True)
class ParseableTime(Check):
    """Check that values are date or timestamp strings that staging can parse."""

    name: ClassVar[str] = "readable"

    def suspects(self) -> Column:
        return is_unreadable(self.column)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    name: ClassVar[str] = "accepted_values"
    values: Sequence[str]

    def suspects(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class Unique(ValueCheck):
    name: ClassVar[str] = "unique"
    min_rows: ClassVar[int] = 2

    def suspects(self) -> Column:
        return col(self.column).isNotNull()


Checks = Mapping[str, Sequence[Check]]

# Data contract for each system's raw export.
RAW_CHECKS: Checks = {
    INTERNAL.export: (
        *map(NotNull, INTERNAL.columns),
        Unique("user_id"),
        Length("user_id", ID_LENGTH),
        AcceptedValues("plan", INTERNAL.plans),
        AcceptedValues("status", INTERNAL.statuses),
        Length("start_date", DATE_LENGTH),
        Length("end_date", DATE_LENGTH),
    ),
    BILLING.export: (
        *map(NotNull, BILLING.columns),
        Unique("customer_id"),
        Length("customer_id", ID_LENGTH),
        AcceptedValues("plan_name", BILLING.plans),
        AcceptedValues("status", BILLING.statuses),
        Length("current_period_start", TIME_LENGTH),
        Length("current_period_end", TIME_LENGTH),
    ),
}
# Raw export checks plus checks for the other workbook sheets.
SHEET_CHECKS: Checks = {
    **RAW_CHECKS,
    "refund_requests": (
        NotNull("request_"),
        Unique("request_"),
        NotNull("customer_id"),
        Length("customer_id", ID_LENGTH),
        AcceptedValues("approved", ("TRUE", "FALSE")),
    ),
    "t_2025_promocodes": (NotNull("code"), Unique("code")),
}
# Open-ended subscriptions have no end date, so these nulls are reported but not quarantined.
_END_DATE_NULL_CHECKS = (NotNull("end_date"), NotNull("canceled_at"))
_CHECK_TYPES = {
    cls.name: cls for cls in (NotNull, Unique, AcceptedValues, Length, ParseableTime)
}


def parse_checks(config: Mapping[str, Mapping[str, Mapping[str, Any]]]) -> Checks:
    """Build checks from a config mapping like ``{"table": {"id": {"length": {"longest": 5}}}}``."""

    def build(column: str, name: str, options: Mapping[str, Any]) -> Check:
        if name not in _CHECK_TYPES:
            raise ValueError(
                f"unknown check {name!r} on {column}; choose from {sorted(_CHECK_TYPES)}"
            )
        return _CHECK_TYPES[name](column, **options)

    return {
        table: [
            build(column, *rule)
            for column, rules in columns.items()
            for rule in rules.items()
        ]
        for table, columns in config.items()
    }


def run_checks(
    tables: Mapping[str, DataFrame], checks: Checks = RAW_CHECKS
) -> DataFrame:
    """Run the checks and return one result row per check.

    Each table is scanned once for row-level checks and once for value-level checks.
    """
    results = []
    for table, df in tables.items():
        row_checks = [
            check for check in checks[table] if not isinstance(check, ValueCheck)
        ]
        value_checks = [
            check for check in checks[table] if isinstance(check, ValueCheck)
        ]
        if row_checks:
            results.append(
                _count_failures(
                    df, table, row_checks, [check.suspects() for check in row_checks]
                )
            )
        if value_checks:
            conditions = [col("number") == idx for idx in range(len(value_checks))]
            results.append(
                _count_failures(
                    _find_violations(df, value_checks), table, value_checks, conditions
                )
            )
    return union_by_name(results).withColumn("passed", col("failures") == 0)


def split_runnable_checks(
    tables: Mapping[str, DataFrame], checks: Checks
) -> tuple[Checks, Checks]:
    """Split checks into (runnable, skipped) based on whether their table and column exist."""
    runnable, skipped = {}, {}
    for table, table_checks in checks.items():
        columns = tables[table].columns if table in tables else ()
        for check in table_checks:
            (runnable if check.column in columns else skipped).setdefault(
                table, []
            ).append(check)
    return runnable, skipped


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Checks = RAW_CHECKS
) -> DataFrame:
    """Return the values that cause failures in :func:`run_checks`, with their row counts."""
    return union_by_name(
        _find_violations(df, checks[table]).select(
            lit(table).alias("table_name"),
            get(lit([check.column for check in checks[table]]), "number").alias(
                "column_name"
            ),
            get(lit([check.name for check in checks[table]]), "number").alias(
                "check_name"
            ),
            "value",
            "row_count",
        )
        for table, df in tables.items()
    )


def get_row_checks(system: System) -> list[Check]:
    """Return the checks that each row from ``system`` must pass to avoid quarantine."""
    contract_checks = [
        check
        for check in RAW_CHECKS[system.export]
        if not isinstance(check, Unique) and check not in _END_DATE_NULL_CHECKS
    ]
    return [*contract_checks, *map(ParseableTime, system.time_columns)]


def validate_rows(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), listing failed checks in ``reasons`` as ``column:check``."""
    reasons = {f"{check.column}:{check.name}": check.suspects() for check in checks}
    invalid = is_true(any_of(reasons.values()))
    return df.filter(~invalid), df.filter(invalid).withColumn(
        "reasons", matching_labels(reasons)
    )


def _find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each failing ``value`` with its ``row_count`` and check index (``number``)."""
    # Wrap values in an array to distinguish a flagged null from a row that was not flagged.
    flagged_values = [
        when(check.suspects(), array(col(check.column).cast("string")))
        for check in checks
    ]
    return (
        df.select(posexplode(array(*flagged_values)).alias("number", "suspect"))
        .filter(col("suspect").isNotNull())
        .groupBy("number", get("suspect", 0).alias("value"))
        .agg(count("*").alias("row_count"))
        .filter(
            col("row_count") >= get(lit([check.min_rows for check in checks]), "number")
        )
    )


def _count_failures(
    df: DataFrame, table: str, checks: Sequence[Check], conditions: Sequence[Column]
) -> DataFrame:
    """Return one row per check, counting the rows that match its entry in ``conditions``."""
    result_exprs = [
        {
            "table_name": table,
            "column_name": check.column,
            "check_name": check.name,
            "failures": count_if(condition),
        }
        for check, condition in zip(checks, conditions, strict=True)
    ]
    return aggregate_rows(df, result_exprs)
