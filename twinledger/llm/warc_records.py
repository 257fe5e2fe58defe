"""Serialize individual WARC records (ISO 28500) and parse them from a byte offset."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."
_RECORD_TERMINATOR = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"([\w!#$%&'*+.^`|~-]+):(.*)\r\n")
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 4096


class MalformedRecord(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[bytes, bytes]:
        """Split the content block into its HTTP header (empty if absent) and payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, _, payload = self.block.partition(_RECORD_TERMINATOR)
        return header, payload


def serialize_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting ``None`` fields. If ``compressed``, return one gzip member."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    record = header.encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR
    return zlib.compress(record, level=3, wbits=31) if compressed else record


def read_records_at(file: BinaryIO, offset: int, compressed: bool) -> Iterator[Record]:
    """Yield the record at ``offset``, or every record in the gzip member that starts there.

    Leaves ``file`` positioned just after the record or member.
    """
    file.seek(offset)
    stream = io.BufferedReader(_GzipMember(file)) if compressed else file
    record = _read_next_record(stream)
    # Peek ahead so the gzip member's checksum is verified before its last record is yielded.
    while compressed and stream.peek(1):
        yield record
        record = _read_next_record(stream)
    yield record


def _read_next_record(stream: BinaryIO) -> Record:
    if not _VERSION.fullmatch(stream.readline(16)):
        raise MalformedRecord("no version line")
    fields, name = {}, None
    while (line := stream.readline(_MAX_LINE_BYTES)) != b"\r\n":
        if field_match := _FIELD.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raise MalformedRecord("a broken header")
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        raise MalformedRecord("no content length")
    return Record(fields, _read_content_block(stream, int(length)))


def _read_content_block(stream: BinaryIO, length: int) -> bytes:
    """Read the content block and validate the record terminator.

    A false-positive record can declare any ``length``, so it is never used to preallocate memory.
    """
    if stream.seekable():
        start = stream.tell()
        in_bounds = start + length <= stream.raw.size() and stream.seek(start + length)
        if not (
            in_bounds and stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        ):
            raise MalformedRecord("a wrong content length")
        stream.seek(start)
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise MalformedRecord("a wrong content length")
    return b"".join(chunks)


class _GzipMember(io.RawIOBase):
    """Decompressed stream of one gzip member. At EOF, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (
                compressed_data := self._inflater.unconsumed_tail
                or self._file.read(_READ_BYTES)
            ):
                raise MalformedRecord("a gzip member that is cut short")
            try:
                data = self._inflater.decompress(compressed_data, len(buffer))
            except zlib.error as error:
                raise MalformedRecord("a damaged gzip member") from error
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
