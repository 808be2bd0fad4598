"""Reads and writes WARC 1.1 records (ISO 28500)."""

import re
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO

from rowgate.llm.archive_files import read_up_to

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_EMPTY_LINE = re.compile(rb"\n\r?\n")


def digest(data: bytes) -> str:
    """Return the SHA-256 digest of ``data`` in WARC header format."""
    return f"sha256:{sha256(data).hexdigest()}"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the trailing blank line) and payload."""
    separator = _EMPTY_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting empty headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    )
    return b"".join(
        [b"WARC/1.1\r\n", lines.encode(errors="replace"), b"\r\n", block, b"\r\n\r\n"]
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record, with header names lowercased.

    Raises ``ValueError`` if a record is malformed or truncated.
    """
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}.")
        headers, name = {}, ""
        while field := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if field[0] in " \t" and name:
                headers[name] += f" {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.lower()] = value.strip()
        length = headers.get("content-length", "")
        if not length.isdigit() or len(block := read_up_to(stream, int(length))) < int(
            length
        ):
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut off.")
        yield headers, block
