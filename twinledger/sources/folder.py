"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class File(NamedTuple):
    path: str
    size: int
    modified: int


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A local, HDFS or object-store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, *parts: str) -> str:
        return "/".join((self.path, *parts))

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``file:/data`` or ``hdfs://host/data``."""
        return self._fs.makeQualified(self._at()).toString()

    def exists(self, *parts: str) -> bool:
        return self._fs.exists(self._at(*parts))

    def names(self, *parts: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(*parts):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(*parts))
        )

    def files(self) -> list[File]:
        """List files recursively, including those Spark skips. A missing directory has none."""
        files = []
        entries = self._fs.listFiles(self._at(), True) if self.exists() else None
        while entries is not None and entries.hasNext():
            entry = entries.next()
            path = entry.getPath().toString()
            files.append(File(path, entry.getLen(), entry.getModificationTime()))
        return sorted(files)

    def uri(self, file: File) -> str:
        """Return the file's path, percent-encoded to match Spark's ``_metadata`` column."""
        return self._hadoop_path(file.path).toUri().toString()

    def lines(
        self, file: File, line_sep: str | None, max_bytes: int
    ) -> Iterator[bytes]:
        """Yield the first lines, split as in Spark's text reader, up to ``max_bytes`` in total."""
        hadoop = self.spark._jvm.org.apache.hadoop
        path = self._hadoop_path(file.path)
        codec = hadoop.io.compress.CompressionCodecFactory(self._fs.getConf()).getCodec(
            path
        )
        stream = self._fs.open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = hadoop.util.LineReader(
                stream, 4096, line_sep and line_sep.encode()
            )
            line = hadoop.io.Text()
            while (
                0
                < (bytes_read := reader.readLine(line, max_bytes, max_bytes + 1))
                <= max_bytes
            ):
                max_bytes -= bytes_read
                yield bytes(line.copyBytes())
        finally:
            stream.close()

    def take_over(self, source: str, *parts: str) -> None:
        """Move a directory here within one file system, or create an empty one if it is missing."""
        src_path = self._hadoop_path(source)
        dst_path = self._at(*parts)
        if not self._fs.exists(src_path):
            self._fs.mkdirs(dst_path)
        elif not (
            self._fs.mkdirs(dst_path.getParent())
            and self._fs.rename(src_path, dst_path)
        ):
            raise OSError(f"cannot move {source} to {self.child(*parts)}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._at(f"draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(self.child(name))

    def _at(self, *parts: str):
        return self._hadoop_path(self.child(*parts))


class TemporaryFolder(Folder):
    """A new, uniquely named subdirectory, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: Folder):
        super().__init__(spark, parent.child(f"twinledger-scratch-{uuid4().hex}"))
        self._fs.mkdirs(self._at())
        self._fs.deleteOnExit(self._at())

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._at())
        self._fs.delete(self._at(), True)
