"""Attaches CSV header metadata to each line of a file, without a shuffle.

A task receives the lines of a file, or of one file split, contiguously. It reads the file's first
line once per split and resolves the column positions from it.
"""

import io
from collections.abc import Iterator, Sequence
from enum import StrEnum
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, substring_index, when
from pyspark.sql.pandas.types import from_arrow_type

from rowgate.functions.csv_fields import BYTE_ORDER_MARK
from rowgate.sources.task_files import resolve_path

_LAYOUT_TYPE = pa.struct(
    {
        "is_header": pa.bool_(),
        "width": pa.int32(),
        "places": pa.list_(pa.int32()),
        "extras": pa.map_(pa.string(), pa.int32()),
    }
)
# Only Spark can decompress these codecs, and it strips any byte-order mark from such files.
_HADOOP_CODECS = ("deflate", "lz4", "snappy")


class HeaderMode(StrEnum):
    """How the columns of a CSV file are matched to the declared schema.

    ``STANDARD`` requires exactly the declared header. ``BY_NAME`` matches the declared columns by
    name in any order, and ``WITH_EXTRAS`` also keeps all other columns as strings. ``BY_POSITION``
    matches by position and ignores the header names, which may be translated. ``INFERRED`` keeps
    all columns of well-formed files, with the types that Spark infers.
    """

    STANDARD = "standard"
    BY_NAME = "by-name"
    WITH_EXTRAS = "with-extras"
    BY_POSITION = "by-position"
    INFERRED = "inferred"


def file_layout(column_names: Sequence[str], header_mode: HeaderMode) -> Column:
    """Return the file layout for each ``line``, given its ``file_path`` and ``file_block_start``.

    The struct holds the ``is_header`` flag, the expected field count (``width``, null if the header
    is rejected), and the positions of the declared columns (``places``) and of the ``extras``.
    The lines must come directly from the file scan.
    """

    @arrow_udf(from_arrow_type(_LAYOUT_TYPE))
    def layout(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_split = None
        for paths, offsets, lines in batches:
            split_changed = pc.or_(
                *(pc.not_equal(col[1:], col[:-1]) for col in (paths, offsets))
            )
            chunks = []
            for start, end in pairwise(
                [0, *np.flatnonzero(split_changed) + 1, len(paths)]
            ):
                path, offset, line = (
                    col[start].as_py() for col in (paths, offsets, lines)
                )
                is_header = np.zeros(end - start, int)
                if (path, offset) != current_split:
                    current_split, is_header[0] = (path, offset), offset == 0
                    header = _read_first_line(path) if line is None else line
                    parsed = _parse_header(header, column_names, header_mode)
                chunks.append(
                    pa.array([(False, *parsed), (True, *parsed)], _LAYOUT_TYPE).take(
                        is_header
                    )
                )
            yield pa.concat_arrays(chunks)

    decompressed_line = when(
        substring_index("file_path", ".", -1).isin(*_HADOOP_CODECS), F.col("line")
    )
    return layout.asNondeterministic()(
        "file_path", "file_block_start", decompressed_line
    )


def _read_first_line(url: str) -> str:
    """Read the first line directly from the file, since Spark strips the byte-order mark."""
    file_system, path = resolve_path(unquote(url))
    with io.BufferedReader(file_system.open_input_stream(path)) as stream:
        return (
            stream.readline()
            .removesuffix(b"\n")
            .removesuffix(b"\r")
            .decode(errors="replace")
        )


def _parse_header(
    header: str, column_names: Sequence[str], header_mode: HeaderMode
) -> tuple[int | None, list[int | None], dict[str, int]]:
    if header_mode in (HeaderMode.STANDARD, HeaderMode.BY_POSITION):
        is_valid = header_mode == HeaderMode.BY_POSITION or header == ",".join(
            column_names
        )
        return (
            len(column_names) if is_valid else None,
            list(range(len(column_names))),
            {},
        )
    raw_names = header.removeprefix(BYTE_ORDER_MARK).split(",")
    positions = {}
    for position, name in enumerate(raw_names):
        positions.setdefault(name.strip(" ").lower(), position)
    declared = [positions.pop(name, None) for name in column_names]
    positions.pop("", None)
    return (
        len(raw_names),
        declared,
        positions if header_mode == HeaderMode.WITH_EXTRAS else {},
    )
