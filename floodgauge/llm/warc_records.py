"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Record types that represent fetched content; the others describe the fetch.
CAPTURE_TYPES = ("response", "revisit", "resource")

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A parsed record. ``head`` holds the HTTP headers, or the entire ``warc-fields`` block."""

    record_id: str | None
    record_type: str | None
    target_uri: str | None
    date: str | None
    concurrent_to: list[str]
    refers_to: str | None
    declared_digest: str | None
    head: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek directly to it."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(header + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_records(content: bytes | Iterable[bytes]) -> Iterator[Record]:
    """Lazily parse records from a plain or gzipped archive, passed as bytes or byte chunks.

    Blocks are delimited only by ``Content-Length``, so a payload may itself look like a record.
    """
    stream = io.BufferedReader(
        _ChunkStream([content] if isinstance(content, bytes) else content), 2**16
    )
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        headers = _read_headers(stream)
        content_length = int(dict(headers).get("content-length", -1))
        block = stream.read(content_length)
        if len(block) != content_length:
            raise ValueError("a record is cut short or does not state its length")
        yield _build_record(headers, block)


class _ChunkStream(io.RawIOBase):
    """A readable stream that lazily consumes an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            value = f"{value} {line.strip()}"
        else:
            name, _, value = line.partition(":")
        headers.append((name.lower(), value.strip()))
    return headers


def _build_record(headers: list[tuple[str, str]], block: bytes) -> Record:
    headers_by_name = dict(headers)
    content_type = headers_by_name.get("content-type", "").lower()
    head, payload = None, block
    if content_type.startswith("application/http"):
        head, payload, *_ = *_BLANK_LINE.split(block, maxsplit=1), b""
    elif content_type.startswith("application/warc-fields"):
        head, payload = block, b""
    return Record(
        record_id=headers_by_name.get("warc-record-id"),
        record_type=headers_by_name.get("warc-type"),
        target_uri=headers_by_name.get("warc-target-uri"),
        date=headers_by_name.get("warc-date"),
        concurrent_to=[
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        refers_to=headers_by_name.get("warc-refers-to"),
        declared_digest=headers_by_name.get("warc-payload-digest"),
        head=None if head is None else head.decode(errors="replace"),
        payload_bytes=len(payload),
        payload_digest=payload_digest(payload),
        payload=payload,
    )
