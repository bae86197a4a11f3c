"""Serialize and parse WARC 1.1 (ISO 28500) records, each stored as a separate gzip member."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record with lowercase header names and a payload stripped of HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def serialize_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize and compress a record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]))
        + compressor.flush()
    )


def deserialize_record(gzip_member: bytes) -> Record:
    """Parse one compressed record, raising `ValueError` if it is corrupt."""
    try:
        return _parse_record(zlib.decompress(gzip_member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error


def scan_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each record in an archive."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(2**16):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(2**16)):
                raise ValueError(
                    f"damaged WARC record: the one at byte {offset} is cut off"
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, _parse_record(b"".join(chunks))
        offset += length


def _parse_record(content: bytes) -> Record:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError(
            "damaged WARC record: no version line, or a wrong Content-Length"
        )
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP response headers that precede the payload in a record."""
    template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return template % content_length + _BLANK_LINE


def format_digest_header(hex_digest: str) -> str:
    """Format a hex SHA-1 digest as the conventional `sha1:<base32>` header value."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def parse_digest_header(header: str | None) -> str | None:
    """Return the hex SHA-1 from a digest header, or None if it is missing or not SHA-1."""
    algorithm, _, value = (header or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
