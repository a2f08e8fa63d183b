"""Parse and serialize individual WARC (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_MAX_LINE_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 24
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class MalformedRecordError(ValueError):
    """Raised when an archive contains an invalid or truncated record."""


class Record(NamedTuple):
    """A WARC record: its header fields, whose names may repeat, and its content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a standalone gzip member, so that readers can seek to any record."""
        header = f"WARC/1.1\r\n{format_fields(self.fields)}Content-Length: {len(self.block)}\r\n\r\n"
        return zlib.compress(
            b"".join([header.encode(), self.block, b"\r\n\r\n"]), level, wbits=31
        )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream one at a time, with lower-case field names."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("expected a version line")
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = dict(fields).get("content-length", "")
        if not length.isdecimal():
            raise MalformedRecordError("expected a content length")
        yield Record(fields, _read_exactly(stream, int(length)))


def format_fields(fields: list[tuple[str, object]]) -> str:
    return "".join(
        [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    )


def parse_fields(lines: bytes) -> list[tuple[str, str]]:
    parts = (
        line.partition(":")
        for line in _FOLDED_LINE.sub(" ", lines.decode(errors="replace")).split("\n")
    )
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def split_http_message(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and raw payload. Transfer and content encodings are not decoded."""
    head, *payload = _HEADER_TERMINATOR.split(block, maxsplit=1)
    return head.decode("latin-1"), b"".join(payload)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so that a corrupt length cannot allocate more memory than the archive's size."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise MalformedRecordError("the archive ends inside a record")
        length -= len(chunks[-1])
    return b"".join(chunks)
