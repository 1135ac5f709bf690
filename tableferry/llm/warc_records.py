"""Split a WARC stream into records and parse their headers and payloads."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_GZIP_WBITS = 31
_CHUNK_BYTES = _MOST_HEAD_BYTES = 1 << 24
_BLANK_LINES = (b"\r\n", b"\n")


def split_into_members(
    stream: BinaryIO, archive: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], int]]:
    """Write each record as a separate gzip member, yielding its headers and compressed size.

    Record boundaries come from ``Content-Length``, so a block may safely contain WARC-like data.
    """
    line = stream.readline(_MOST_HEAD_BYTES)
    while line:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        raw_headers, headers = _read_headers(stream)
        if (remaining := _parse_content_length(headers)) is None:
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        length = archive.write(compressor.compress(line + raw_headers))
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise ValueError("the last record is cut short")
            remaining -= len(chunk)
            length += archive.write(compressor.compress(chunk))
        while (line := stream.readline(_MOST_HEAD_BYTES)) in _BLANK_LINES:
            length += archive.write(compressor.compress(line))
        yield headers, length + archive.write(compressor.flush())


def parse_member(member: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Return a record's headers, payload size (the original's for a revisit) and stored payload."""
    record = io.BytesIO(zlib.decompress(member, wbits=_GZIP_WBITS))
    _, headers = _read_headers(record)
    block = io.BytesIO(record.read(_parse_content_length(headers)))
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers = _read_headers(block)[1] if is_http else {}
    payload = block.read()
    is_revisit = headers.get("warc-type") == "revisit"
    return (
        headers,
        _parse_content_length(http_headers) if is_revisit else len(payload),
        payload,
    )


def _read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read through the next blank line and return the raw bytes and headers by lowercase name."""
    raw_headers, headers, name = bytearray(), {}, ""
    while line := stream.readline(_MOST_HEAD_BYTES - len(raw_headers)):
        raw_headers += line
        if line in _BLANK_LINES:
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            headers[name] = f"{headers[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip()
    return bytes(raw_headers), headers


def _parse_content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None
