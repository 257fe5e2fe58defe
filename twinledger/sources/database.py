"""Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new one, so a failed job loses data and
readers can see partial writes. Here every write goes to a new folder, a *load*, and a small JSON
commit file then lists the loads that make up each table. The same file records job progress, so
data and progress stay consistent. Nothing is deleted. A database supports one writer at a time.

Streaming writes instead append numbered *parts* to one load, and the commit file records how many
parts are committed.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import product
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from twinledger.functions.columns import collection_literal, is_true
from twinledger.sources.folder import Folder
from twinledger.sources.scratch import new_output_path

# Use a header row, escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "json": {}, "csv": CSV_OPTIONS}
PART = "_part"
_LOAD = "_load"
_COMMITS = "_commits"
_ALL_LOADS = slice(None)


class Snapshot:
    """A database's tables and job progress as of a single commit."""

    def __init__(
        self, folder: Folder, tables: dict[str, dict], progress: dict[str, Any]
    ):
        self.folder = folder
        self.spark = folder.spark
        self.tables = dict(tables)
        self.progress = dict(progress)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's loads, oldest first."""
        if name not in self.tables:
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        return [self.folder.child(name, load) for load in self.tables[name]["loads"]]

    def read(self, name: str, loads: slice = _ALL_LOADS) -> DataFrame:
        """Read a table, or a slice of its loads."""
        return self._scan(name, self.locations(name)[loads])

    def read_partitions(
        self, name: str, column: str, values: Collection[Any]
    ) -> DataFrame:
        """Read the given partitions of a table without listing the others."""
        requested = product(
            self.tables[name]["loads"], (f"{column}={value}" for value in values)
        )
        existing = [
            partition for partition in requested if self.folder.exists(name, *partition)
        ]
        return self._scan(
            name, [self.folder.child(name, *partition) for partition in existing]
        )

    def _scan(self, name: str, locations: list[str]) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.format(metadata["format"]).options(
            basePath=self.folder.child(name), **FORMAT_OPTIONS[metadata["format"]]
        )
        if part_counts := {
            load.partition("=")[2]: n for load, n in metadata["loads"].items() if n
        }:
            read_schema = StructType([*schema]).add(PART, "long").add(_LOAD, "string")
            is_uncommitted = (
                col(PART)
                > collection_literal(part_counts, "map<string, bigint>")[col(_LOAD)]
            )
            df = (
                reader.schema(read_schema)
                .load(locations)
                .filter(~is_true(is_uncommitted))
            )
        else:
            df = reader.schema(schema).load(locations).drop(_LOAD)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)


class Transaction(Snapshot):
    """A snapshot with pending writes that are invisible to other readers until committed."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        order_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace a table with ``rows``, sorting each file by ``order_by``, and read it back."""
        load = _generate_load_name()
        if order_by:
            rows = rows.sortWithinPartitions(*partition_by, *order_by)
        writer = rows.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(self.folder.child(name, load))
        self.tables[name] = _build_table_metadata(
            rows.schema, load, file_format=file_format
        )
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, keep: slice = _ALL_LOADS, **write_options: Any
    ) -> DataFrame:
        """Append ``rows`` after the loads in ``keep`` and return the appended rows as stored.

        The table is created if needed. Columns are matched by name. New columns go at the end of
        the schema and read as null in existing rows, which are not rewritten.
        """
        base_metadata = self._widened(name, rows.schema, keep)
        appended_df = self.replace(name, rows, **write_options)
        self._follow(name, base_metadata)
        return appended_df

    def extend(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Like :meth:`append`, but for frequent writes: the commit file stays the same size.

        Each part number is claimed before it is written. A part that was claimed but never
        committed closes its load to further writes, so its rows never become visible.
        """
        base_metadata = self._widened(name, rows.schema)
        load, num_parts = (
            list(base_metadata["loads"].items())[-1] if base_metadata else (None, None)
        )
        is_open = num_parts and base_metadata["schema"] == self.tables[name]["schema"]
        if not is_open or self.folder.exists(name, load, "_claims", str(num_parts + 1)):
            load, num_parts = _generate_load_name(), 0
        Folder(self.spark, self.folder.child(name, load, "_claims")).create(
            str(num_parts + 1), b""
        )
        part_df = rows.withColumn(PART, lit(num_parts + 1).cast("bigint"))
        part_df.write.parquet(
            self.folder.child(name, load), "append", list(partition_by)
        )
        self.tables[name] = _build_table_metadata(rows.schema, load, num_parts + 1)
        self._follow(name, base_metadata)

    def adopt(
        self, name: str, source_dir: str, schema: StructType, replacing: bool
    ) -> None:
        """Replace or append to a table by moving in a folder of Parquet files, if it exists."""
        base_metadata = {} if replacing else self._widened(name, schema)
        load = _generate_load_name()
        self.folder.take_over(source_dir, name, load)
        self.tables[name] = _build_table_metadata(schema, load)
        self._follow(name, base_metadata)

    def record(self, job: str, progress: Any) -> None:
        """Record the progress of ``job`` (any JSON value), to be committed with these writes."""
        self.progress[job] = progress

    def _widened(
        self, name: str, incoming_schema: StructType, keep: slice = _ALL_LOADS
    ) -> dict:
        """Return metadata with the merged schema and retained loads, or ``{}`` for a new table."""
        if (metadata := self.tables.get(name)) is None:
            return {}
        schema = StructType.fromJson(metadata["schema"])
        dtypes = {field.name: field.dataType.simpleString() for field in schema}
        for field in incoming_schema:
            if field.name not in dtypes:
                schema.add(field)
            elif dtypes[field.name] != (incoming_type := field.dataType.simpleString()):
                raise TypeError(
                    f"column {field.name} is {dtypes[field.name]}, not {incoming_type}"
                )
        loads = dict(list(metadata["loads"].items())[keep])
        return metadata | {"schema": schema.jsonValue(), "loads": loads}

    def _follow(self, name: str, base_metadata: dict) -> None:
        if base_metadata:
            self.tables[name] = base_metadata | {
                "loads": base_metadata["loads"] | self.tables[name]["loads"]
            }


class Database:
    """A folder of tables. The database is created by its first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._commits = Folder(spark, self.folder.child(_COMMITS))
        self._version = 0
        self._snapshot = Snapshot(self.folder, {}, {})

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Later commits do not affect it or DataFrames read from it."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        version, stride = self._version, 1
        while stride:
            if self._commits.exists(_format_commit_filename(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._version:
            commit = json.loads(
                self._commits.read_text(_format_commit_filename(version))
            )
            self._snapshot, self._version = Snapshot(self.folder, **commit), version
        return self._snapshot

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none of them if it raises."""
        snapshot = self.snapshot()
        commit_name = _format_commit_filename(self._version + 1)
        transaction = Transaction(self.folder, snapshot.tables, snapshot.progress)
        yield transaction
        commit = {"tables": transaction.tables, "progress": transaction.progress}
        self._commits.create(commit_name, json.dumps(commit).encode())

    def tables(self) -> list[str]:
        return sorted(self.snapshot().tables)

    def has(self, name: str) -> bool:
        return name in self.snapshot().tables

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the last committed progress of ``job``."""
        return self.snapshot().progress.get(job, default)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(self, name: str, rows: DataFrame, **write_options: Any) -> DataFrame:
        """Replace one table and read it back; see :meth:`Transaction.replace`."""
        with self.transaction() as transaction:
            return transaction.replace(name, rows, **write_options)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's loads. Streaming loads may contain uncommitted parts."""
        return self.snapshot().locations(name)

    def superseded_locations(self, name: str) -> list[str]:
        """Return the paths of a table's old versions and failed writes, which can be expired."""
        all_locations = {
            self.folder.child(name, load) for load in self.folder.names(name)
        }
        return sorted(all_locations - set(self.locations(name)))


class Warehouse:
    """The layer and job databases under one root folder, which defaults to a new path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = Folder(spark, path or new_output_path(spark)).qualified()
        self._databases: dict[str, Database] = {}

    def database(self, name: str) -> Database:
        if name not in self._databases:
            self._databases[name] = Database(self.spark, f"{self.path}/{name}")
        return self._databases[name]

    def databases(self) -> dict[str, Database]:
        """Return all databases that have a commit log, keyed by name."""
        folder = Folder(self.spark, self.path)
        names = (name for name in folder.names() if folder.exists(name, _COMMITS))
        return {name: self.database(name) for name in names}

    @property
    def raw(self) -> Database:
        return self.database("raw")

    @property
    def lookups(self) -> Database:
        return self.database("lookups")

    @property
    def staging(self) -> Database:
        return self.database("staging")

    @property
    def core(self) -> Database:
        return self.database("core")

    @property
    def audit(self) -> Database:
        return self.database("audit")


def _format_commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _generate_load_name() -> str:
    return f"{_LOAD}=v{uuid4().hex}"


def _build_table_metadata(
    schema: StructType,
    load: str,
    num_parts: int | None = None,
    file_format: str = "parquet",
) -> dict:
    return {
        "format": file_format,
        "schema": schema.jsonValue(),
        "loads": {load: num_parts},
    }
