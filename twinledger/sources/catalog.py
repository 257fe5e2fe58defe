"""Spark SQL views over warehouse tables. Each view is a snapshot as of its creation.

View names derive from the warehouse's folders, so any later session can list and read the tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from twinledger.model import SYSTEMS
from twinledger.operators.frames import create_literal_df, union_by_name
from twinledger.sources.database import PART, Database, Snapshot, Warehouse
from twinledger.sources.keyed import REMOVED, REVISION, read_current_rows


def create_temporary_views(warehouse: Warehouse) -> dict[tuple[str, str], str]:
    """Create a temporary view ``<database>_<table>`` for each table and return the view names."""
    names = {}
    for layer, database, table in _tables(warehouse):
        names[layer, table] = _make_unique_name(
            _sanitize_identifier(f"{layer}_{table}"), names.values()
        )
        read_current_rows(database, table).createOrReplaceTempView(names[layer, table])
    return names


def register_views(warehouse: Warehouse, prefix: str) -> list[str]:
    """Expose each Parquet table to other tools as the catalog view ``<prefix>_<database>.<table>``.

    Databases are created as needed. Call this again after a run to point each view at the latest
    version of its table. Returns the view names.
    """
    spark, views = warehouse.spark, []
    for layer, database, table in _tables(warehouse):
        snapshot = database.snapshot()
        schema = _sanitize_identifier(f"{prefix}_{layer}")
        if snapshot.tables[table]["format"] == "parquet":
            views.append(
                _make_unique_name(f"{schema}.{_sanitize_identifier(table)}", views)
            )
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {views[-1]} AS {_build_view_query(snapshot, table)}"
            )
    return views


def describe_views(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return each view's row count and, if it has an id column, its distinct subscriber count."""
    empty_df = create_literal_df(
        spark, [], "sql_name string, row_count bigint, subscriber_count bigint"
    )
    summary_dfs = [empty_df]
    for name in names:
        df = spark.table(name)
        id_cols = [system.id for system in SYSTEMS if system.id in df.columns]
        subscriber_count = count_distinct(id_cols[0]) if id_cols else lit(None)
        summary_dfs.append(
            df.agg(lit(name), count("*"), subscriber_count).toDF(*empty_df.columns)
        )
    return union_by_name(summary_dfs)


def _tables(warehouse: Warehouse) -> Iterator[tuple[str, Database, str]]:
    for layer, database in warehouse.databases().items():
        # Sort the library's hyphenated tables last, so a sheet keeps its name on a collision.
        for table in sorted(database.tables(), key=lambda name: "-" in name):
            yield layer, database, table


def _build_view_query(snapshot: Snapshot, table: str) -> str:
    metadata = snapshot.tables[table]
    dtypes = dict(snapshot.read(table).dtypes)

    def build_select(stored_cols: list[str], source_clause: str) -> str:
        select_exprs = (
            f"`{name}`" if name in stored_cols else f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in dtypes.items()
        )
        return f"SELECT {', '.join(select_exprs)} {source_clause}"

    selects = [build_select([], "WHERE false")]
    for load_index, num_parts in enumerate(metadata["loads"].values()):
        if snapshot.read(table, slice(load_index, load_index + 1)).inputFiles():
            path = snapshot.locations(table)[load_index]
            source_clause = f"FROM parquet.`{path}`" + (
                f" WHERE {PART} <= {num_parts}" if num_parts else ""
            )
            selects.append(
                build_select(snapshot.spark.read.parquet(path).columns, source_clause)
            )
    union_sql = " UNION ALL ".join(selects)
    if "keyed" not in metadata:
        return union_sql
    key_cols = ", ".join(metadata["keyed"]["keys"])
    output_cols = ", ".join(
        f"`{name}`" for name in dtypes if name not in (REVISION, REMOVED)
    )
    return f"""
        SELECT {output_cols} FROM ({union_sql}) LEFT JOIN (
            SELECT {key_cols}, max({REVISION}) AS _newest FROM ({union_sql})
            WHERE {REVISION} > 0 GROUP BY {key_cols}
        ) USING ({key_cols})
        WHERE {REVISION} >= coalesce(_newest, 0) AND NOT {REMOVED}"""


def _sanitize_identifier(name: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", name.lower())


def _make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    while name in existing_names:
        name += "_"
    return name
