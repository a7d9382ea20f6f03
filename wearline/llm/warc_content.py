"""Extract WARC record payloads from plain blocks or HTTP messages, whose bodies may be chunked and compressed."""

import re
import zlib
from typing import NamedTuple

from wearline.llm.warc_format import TERMINATOR, Record

# Guards against decompression bombs: a body can expand 1000x. Bodies that would exceed this limit stay compressed.
MAX_INFLATED_BYTES = 64 << 20

# The zlib wbits values to try for each content encoding. Some servers send raw deflate without the zlib wrapper.
_WBITS_BY_ENCODING = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}

_STATUS = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_FIELD = re.compile(
    r"\n(content-type|content-encoding|transfer-encoding):([^\n]*)", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


class Content(NamedTuple):
    """A record's payload and metadata. ``content_encoding`` is the compression still applied to ``payload``, if any."""

    http_status: int | None
    content_type: str | None
    content_encoding: str | None
    payload: bytes


def extract_content(record: Record, inflate: bool) -> Content:
    """Return the record's payload and header metadata, stripping any HTTP header and chunked transfer encoding."""
    block_type = record.fields.get("content-type", "")
    if not block_type.lower().startswith("application/http"):
        return Content(None, block_type or None, None, record.block)
    raw_header, _, body = record.block.partition(TERMINATOR)
    header = raw_header.decode(errors="replace")
    fields = {name.lower(): value.strip() for name, value in _FIELD.findall(header)}
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _decode_chunked_body(body)
    encoding = fields.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        encoding = None
    elif inflate and (decompressed := _decompress_body(body, encoding)) is not None:
        encoding, body = None, decompressed
    status = _STATUS.match(header)
    return Content(
        int(status[1]) if status else None,
        fields.get("content-type") or None,
        encoding,
        body,
    )


def _decompress_body(body: bytes, encoding: str) -> bytes | None:
    """Decompress the body. Return None unless it is one complete stream in a known encoding within the size limit."""
    for wbits in _WBITS_BY_ENCODING.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            data = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data:
            return data
    return None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning the available data if it is truncated.

    Some crawlers store the decoded body but keep the Transfer-Encoding header, so a non-chunked body is returned as is.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if not b"\r\n".startswith(body[chunk_end : chunk_end + 2]):
            return body
        chunks.append(body[size_match.end() : chunk_end])
        pos = chunk_end + 2
    is_truncated = chunks and b"\n" not in body[pos:]
    return b"".join(chunks) if is_truncated else body
