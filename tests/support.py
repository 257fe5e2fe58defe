"""Helpers for building small input tables and comparing results with expected rows or SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from twinledger.model import BILLING, INTERNAL
from twinledger.sources.database import Transaction
from twinledger.sources.folder import Folder
from twinledger.sources.lookups import DEFAULT_ENTRIES
from twinledger.sources.schemas import SCHEMAS

JULY = datetime(2025, 7, 10, 12)
APP_HEADER = ",".join(INTERNAL.columns)
BILLING_HEADER = ",".join(BILLING.columns)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def app_row(user_id: str | None, **fields: object) -> dict:
    """Build an active app subscription, activated an hour after the :func:`billing_row` payment."""
    defaults = {
        "plan": "PRO_ANNUAL",
        "status": "active",
        "start_date": "2024-03-10",
        "end_date": None,
        "last_updated": "2024-03-10 10:00:00",
    }
    return {"user_id": user_id, **defaults, **fields}


def billing_row(customer_id: str | None, **fields: object) -> dict:
    """Build an active billing subscription that matches :func:`app_row`."""
    defaults = {
        "plan_name": "Pro Annual",
        "status": "active",
        "current_period_start": "2024-03-10 09:00:00",
        "current_period_end": "2025-03-10 09:00:00",
        "canceled_at": None,
    }
    return {"customer_id": customer_id, **defaults, **fields}


def change(
    change_id: int, record: dict, at: float = 0, lag: float = 1, deleted=False
) -> dict:
    """Build a CDC event ``at`` seconds after :data:`JULY`, received ``lag`` seconds later."""
    return {
        **record,
        "change_id": change_id,
        "changed_at": JULY + timedelta(seconds=at),
        "received_at": JULY + timedelta(seconds=at + lag),
        "is_deleted": deleted,
    }


def append_rows(
    data_dir: Path | str, table: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append a Parquet file to a table. Rows are mappings, or tuples in column order."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores names with a leading underscore, so a stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables. Omitted lookups use their defaults; other omitted tables are empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, DEFAULT_ENTRIES.get(table, ())))
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write the given text files under ``directory`` and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


@contextmanager
def failing_write(table: str) -> Iterator[None]:
    """Inject a failure right after ``table`` is written and assert that the block raises it."""

    def inject_failure(write):
        def wrapper(self, name, *args, **kwargs):
            result = write(self, name, *args, **kwargs)
            if name == table:
                raise OSError("planted failure")
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="planted failure"
    ):
        for method in ("replace", "extend", "adopt"):
            patch.setattr(
                Transaction, method, inject_failure(getattr(Transaction, method))
            )
        yield


@contextmanager
def failing_commit(after: int = 0, published: bool = False) -> Iterator[None]:
    """Let ``after`` commits succeed, fail the next one and assert that the block raises.

    The failure occurs before that commit is written, or just after it if ``published`` is true.
    """
    original_create = Folder.create
    commit_counter = count()

    def create(self, name, text):
        should_fail = self.path.endswith("_commits") and next(commit_counter) == after
        if published or not should_fail:
            original_create(self, name, text)
        if should_fail:
            raise OSError("planted failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planted failure"
    ):
        patch.setattr(Folder, "create", create)
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        schema_rows = connection.execute(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order."""
    columns, rows = run_sql(data_dir, query)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""
    actual, expected = Counter(map(_to_hashable, actual)), Counter(
        map(_to_hashable, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    message = (
        f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    )
    assert len(extra) == len(missing) and all(
        map(_rows_are_close, extra, missing)
    ), message


def collect_by_key(df: DataFrame, key: str = "user_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(row: Sequence) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
