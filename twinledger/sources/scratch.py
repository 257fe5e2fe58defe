"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from twinledger.session import default_settings
from twinledger.sources.folder import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Folder(spark, path or _get_local_temp_dir().name)


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for a job with no configured output path."""
    return get_shared_folder(spark).child(f"twinledger-output-{uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory. It is deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no such scope."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(folder.remove)
    return folder.child("data")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` and read it back to truncate lineage and give Spark size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``build_fn()``, then delete its intermediate scratch tables and shuffle files."""
    path = new_scratch_path(spark)
    with scratch_scope(), default_settings(spark, {_SHUFFLE_CLEANUP: "true"}):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, deleted with its contents on process exit."""
    return tempfile.TemporaryDirectory(prefix="twinledger-", ignore_cleanup_errors=True)
