"""Batch and streaming readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from twinledger.model import BILLING, INTERNAL, SYSTEMS, System
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.database import Warehouse
from twinledger.sources.folder import Folder, escape_glob_path
from twinledger.sources.keyed import read_current_rows
from twinledger.sources.schemas import (
    LOOKUP_COLUMNS,
    PLAN_MAPPING,
    SCHEMAS,
    STATUS_MAPPING,
)

# Default target databases of the ingestion commands.
LOADED_DATABASES = ("raw", "sheets", "lookups")
# Cap the micro-batch size so that little work is lost if a stream stops during a large backlog.
_BYTES_PER_BATCH = 512 * 1024**3


class Dataset:
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files.

    The folder may also be a warehouse: tables without such a file are read from its raw and lookup
    databases, so every report can run on ingested data.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def table(self, name: str, optional: Collection[str] = ()) -> DataFrame:
        """Read a table's declared columns, plus any ``optional`` columns that are present."""
        if self.folder.exists(f"{name}.parquet"):
            path = self.folder.child(f"{name}.parquet")
            schema = SCHEMAS[name]
            stored = self.spark.read.parquet(path).dtypes if optional else []
            schema += "".join(
                f", {col} {dtype}" for col, dtype in stored if col in optional
            )
            return self.spark.read.schema(schema).parquet(path)
        warehouse = Warehouse(self.spark, self.folder.path)
        database = warehouse.lookups if name in LOOKUP_COLUMNS else warehouse.raw
        if not database.has(name):
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        stored = database.read(name)
        declared_cols = StructType.fromDDL(SCHEMAS[name]).names
        return stored.select(
            *declared_cols, *(col for col in stored.columns if col in optional)
        )

    def find(
        self, name: str, databases: Sequence[str] = LOADED_DATABASES
    ) -> DataFrame | None:
        """Read any table from its Parquet file, or else from the first database that has it."""
        if self.folder.exists(f"{name}.parquet"):
            path = self.folder.child(f"{name}.parquet")
            return (
                self.table(name) if name in SCHEMAS else self.spark.read.parquet(path)
            )
        candidate_dbs = map(Warehouse(self.spark, self.folder.path).database, databases)
        return next(
            (read_current_rows(db, name) for db in candidate_dbs if db.has(name)), None
        )

    def files(self, name: str) -> DataFrame:
        """List a table's files (``path``, ``length``, ``modified``) without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        modified = unix_millis("modificationTime").alias("modified")
        return reader.load(self._path_of(name)).select("path", "length", modified)

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's :meth:`files`."""
        reader = self.spark.read.schema(SCHEMAS[name]).option(
            "basePath", self.folder.path
        )
        return reader.load([escape_glob_path(path) for path in paths], "parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads a table's files as they arrive."""
        parent, _, basename = self._path_of(name).rpartition("/")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
        # The streaming file source rejects a single file's path but accepts a glob that matches it.
        return reader.parquet(f"{parent}/{{{basename}}}")

    def _path_of(self, name: str) -> str:
        if not self.folder.exists(f"{name}.parquet"):
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        return self.folder.child(f"{name}.parquet")

    @cached_property
    def internal(self) -> DataFrame:
        return self.table(INTERNAL.export)

    @cached_property
    def billing(self) -> DataFrame:
        return self.table(BILLING.export)

    @cached_property
    def exports(self) -> dict[System, DataFrame]:
        return {INTERNAL: self.internal, BILLING: self.billing}

    @cached_property
    def feeds(self) -> dict[System, DataFrame]:
        return {system: self.table(system.feed) for system in SYSTEMS}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(
            lambda: self.table(PLAN_MAPPING), lambda: self.table(STATUS_MAPPING)
        )
