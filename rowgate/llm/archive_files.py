"""Streams archive files inside tasks, on any file system that PyArrow can reach."""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from rowgate.sources.task_files import resolve_path

# What reading raises when a compressed file is cut off or corrupt.
CORRUPT_STREAM_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_BUFFER_BYTES = 1 << 20


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, and decompress it if it starts like gzip."""
    file_system, path = resolve_path(uri)
    with io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes or all that are left, without reserving memory for a false length."""
    parts = []
    while length and (part := stream.read(min(length, _BUFFER_BYTES))):
        parts.append(part)
        length -= len(part)
    return b"".join(parts)


def write_archive(uri: str, records: Iterable[bytes], gzip_level: int = 1) -> None:
    """Write each record as a gzip member of its own, so that a reader can seek to any of them.

    The file gets its name only when it is whole. A lost attempt leaves at most a hidden file.
    """
    file_system, path = resolve_path(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    hidden = f"{folder}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(hidden, None, _BUFFER_BYTES) as stream:
        for record in records:
            stream.write(zlib.compress(record, gzip_level, wbits=zlib.MAX_WBITS + 16))
    file_system.move(hidden, path)
