"""Read and serialize individual WARC records (ISO 28500), uncompressed or gzipped per record, and open archives."""

import io
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

# Byte sequences that mark the start and end of a record.
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. ``fields`` has lowercase keys; ``successor`` is the expected offset of the next record."""

    fields: dict[str, str]
    block: bytes
    successor: int


def serialize(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    record = b"".join((VERSION_LINES[-1], header, block, TERMINATOR))
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def read_record_at(
    file: BinaryIO, offset: int, compressed: bool, with_block: bool
) -> Record | None:
    """Parse the record at ``offset``, or return None if no complete, well-formed record starts there."""
    file.seek(offset)
    stream = io.BufferedReader(_GzipMember(file)) if compressed else file
    try:
        fields = _read_header(stream)
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit() and len(length) < 16):
            return None
        block = _read_block(stream, int(length), with_block)
        if stream.read(len(TERMINATOR)) != TERMINATOR or compressed and stream.read(1):
            return None
    except (zlib.error, EOFError):
        return None
    return Record(fields, block, file.tell())


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI (not percent-encoded) to a PyArrow filesystem and path for use in a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    parts = urlsplit(uri)
    base_uri = f"{parts.scheme}://{parts.netloc}"
    return fs.FileSystem.from_uri(base_uri + quote(uri.removeprefix(base_uri)))


def open_archive(uri: str) -> BinaryIO:
    arrow_fs, path = resolve_uri(uri)
    return io.BufferedReader(arrow_fs.open_input_file(path), buffer_size=1 << 20)


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. Return an empty dict if the header is invalid."""
    if stream.readline(len(VERSION_LINES[0])) not in VERSION_LINES:
        return {}
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon:
            return {}
        fields[name] = value.strip(" \t\r\n")
    return fields


def _read_block(stream: BinaryIO, length: int, with_block: bool) -> bytes:
    """Read or skip a content block. Skipping never allocates the length declared by a false-positive candidate."""
    if with_block:
        return stream.read(length)
    if stream.seekable():
        stream.seek(min(stream.tell() + length, stream.raw.size()))
    else:
        while length and (data := stream.read(min(length, 1 << 20))):
            length -= len(data)
    return b""


class _GzipMember(io.RawIOBase):
    """Decompresses one gzip member from the current file position. A full read leaves the file just past the member."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed_data = self.inflater.unconsumed_tail or self.file.read1(
                _READ_BYTES
            )
            if not compressed_data:
                raise EOFError("the file ends inside a gzip member")
            data = self.inflater.decompress(compressed_data, len(buffer))
            self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
