"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from rowgate.llm.archive_files import CORRUPT_STREAM_ERRORS, read_up_to

# Header line patterns by version. Older crawlers left spaces in URLs and content types.
_SHARED_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}|\d{8}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    1: re.compile(_SHARED_FIELDS + r" (?P<length>\d{1,18})", re.ASCII),
    # Uncaptured fields: result code, checksum, location, offset and file name.
    2: re.compile(
        _SHARED_FIELDS + r" \S+ \S+ \S+ \S+ \S+ (?P<length>\d{1,18})", re.ASCII
    ),
}
_MAX_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A capture or the file's version block. ``offset`` refers to the uncompressed stream."""

    offset: int
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes
    is_truncated: bool


class ArcReader:
    """Iterate over the ARC records in a stream using their declared lengths.

    A version block sets the version of subsequent headers, so concatenated files are supported.
    Invalid lines are skipped until the next valid header and counted in ``skipped_bytes``.
    ``ended_early`` indicates that the file is truncated or its compressed data is corrupt.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0
        self.ended_early = False

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            yield from self._records()
        except CORRUPT_STREAM_ERRORS:
            self.ended_early = True

    def _records(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := self._stream.readline(_MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            text = line.decode(errors="surrogateescape").rstrip("\r\n")
            is_version_block = text.startswith("filedesc:")
            # The version 1 pattern is permissive enough to read the version block of any version.
            header = _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(
                text
            )
            if not header or not (date := _to_iso_date(header["date"])):
                self.skipped_bytes += len(line)
                continue
            block = read_up_to(self._stream, int(header["length"]))
            offset += len(block)
            self.ended_early = len(block) < int(header["length"])
            if is_version_block:
                version = {b"1": 1, b"2": 2}.get(block.lstrip()[:1], version)
            url, ip, content_type = header.group("url", "ip", "content_type")
            yield ArcRecord(start, url, ip, date, content_type, block, self.ended_early)


def _to_iso_date(digits: str) -> str | None:
    try:
        return (
            f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]:0<6}').isoformat()}Z"
        )
    except ValueError:
        return None
