"""Binary file I/O for Spark tasks, on any filesystem that Arrow supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from twinledger.sources.folder import Folder


def require_empty_output_dir(spark: SparkSession, path: str) -> str:
    """Return the output directory's qualified URI, or raise ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    return folder.qualified()


def partition_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current partition and stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` once the write completes.

    Failed tasks therefore never expose partial files to readers, and retries create no duplicates.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI for Arrow by percent-encoding it and mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
