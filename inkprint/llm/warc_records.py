"""Locate and parse uncompressed or individually gzipped WARC records in a seekable file."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 1 << 16
MAX_INFLATED_BYTES = 256 << 20
RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[\w-]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_FIELD = re.compile(r"([\w-]+):((?:[^\r\n]|\r\n[ \t])*+)")
_CODING_FIELDS = ("content-encoding", "transfer-encoding")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[^\r\n]*+\r\n")
_READ_BYTES = 4_096


class Record(NamedTuple):
    """A WARC record's headers (keyed by lowercase name), content block and end offset."""

    headers: dict[str, str]
    block: bytes
    successor: int


def find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    """Yield offsets of WARC or gzip magic bytes in a range. Payloads can cause false positives."""
    file.seek(start)
    data = file.read(end - start + len(_PLAIN_MAGIC))
    for magic in (_PLAIN_MAGIC, _GZIP_MAGIC):
        offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), data)
        )
        yield from (offset for offset in offsets if offset < end)


def read_record(
    file: BinaryIO, file_size: int, offset: int, with_block: bool = True
) -> Record | None:
    """Read the record at ``offset``, or return None if no complete record starts there."""
    file.seek(offset)
    data = file.read(_READ_BYTES)
    if data.startswith(_GZIP_MAGIC):
        return _inflate_record(file, data)
    if RECORD_END not in data:
        data += file.read(MAX_HEADER_BYTES)
    if not (parsed_header := _parse_header(data)):
        return None
    headers, start, end = parsed_header
    if offset + end + len(RECORD_END) > file_size:
        return None
    file.seek(offset + (start if with_block else end))
    block = file.read(end - start if with_block else 0)
    return (
        Record(headers, block, file.tell())
        if file.read(len(RECORD_END)) == RECORD_END
        else None
    )


def split_http_message(record: Record) -> tuple[bytes | None, bytes]:
    """Split a content block into its HTTP head (None for non-HTTP records) and payload."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return None, record.block
    http_head, _, payload = record.block.partition(RECORD_END)
    return http_head, payload


def decode_http_body(
    http_head: bytes | None, payload: bytes, limit: int = MAX_INFLATED_BYTES
) -> bytes | None:
    """Decode the chunked, gzip and deflate encodings declared in the HTTP headers.

    Returns None if an encoding is unsupported, the payload is corrupt, or it decompresses to more
    than ``limit`` bytes.
    """
    fields = _FIELD.findall((http_head or b"").decode("latin-1").lower())
    encodings = [
        value
        for coding_field in _CODING_FIELDS
        for name, value in fields
        if name == coding_field
    ]
    for encoding in reversed(re.findall(r"[\w-]+", ",".join(encodings))):
        if not payload:
            break
        if encoding == "chunked":
            payload = _decode_chunked(payload)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            payload = _inflate_body(payload, limit)
        elif encoding != "identity":
            return None
    return payload


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return None


def _inflate_body(compressed: bytes, limit: int) -> bytes | None:
    """Decompress gzip, zlib or raw deflate data. Servers label any of these as gzip or deflate."""
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        body, remaining = bytearray(), compressed
        with suppress(zlib.error):
            while True:
                inflater = zlib.decompressobj(window_bits)
                body += inflater.decompress(remaining, limit - len(body) + 1)
                if not inflater.eof or len(body) > limit:
                    return None
                if not (remaining := inflater.unused_data).startswith(_GZIP_MAGIC):
                    return bytes(body)
    return None


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse a leading WARC header into its fields and the content block's start and end offsets."""
    if not (match := _HEADER.match(data, 0, MAX_HEADER_BYTES)):
        return None
    fields = _FIELD.findall(match[1].decode(errors="replace"))
    headers = {
        name.lower(): value.replace("\r\n", "").strip(" \t") for name, value in fields
    }
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        return None
    return headers, match.end(), match.end() + int(length)


def _inflate_record(file: BinaryIO, compressed: bytes) -> Record | None:
    """Decompress a gzip member holding exactly one record. Return None early for anything else."""
    inflater = zlib.decompressobj(wbits=31)
    data = bytearray()
    header = None
    while compressed:
        try:
            data += inflater.decompress(compressed)
        except zlib.error:
            return None
        header = header or _parse_header(bytes(data[:MAX_HEADER_BYTES]))
        if len(data) > (header[2] + len(RECORD_END) if header else MAX_HEADER_BYTES):
            return None
        compressed = b"" if inflater.eof else file.read(_READ_BYTES)
    if not (inflater.eof and header and data[header[2] :] == RECORD_END):
        return None
    return Record(
        header[0],
        bytes(data[header[1] : header[2]]),
        file.tell() - len(inflater.unused_data),
    )
