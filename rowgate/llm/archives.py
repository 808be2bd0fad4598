"""Converts legacy ARC web archives to WARC and reads WARC files into a DataFrame.

Conversion takes two passes. The first lists the captures with their payload digests so that Spark
can find duplicate payloads across all files. The second streams each ARC file into one WARC file.
Payloads are never shuffled, and each task holds only one record in memory at a time.
"""

import ipaddress
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    min_by,
    struct,
    try_to_timestamp,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowgate.llm.arc import ArcReader, ArcRecord
from rowgate.llm.archive_files import open_archive, write_archive
from rowgate.llm.warc import (
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    digest,
    read_records,
    serialize_record,
    split_http,
)
from rowgate.operators.joins import spread_join
from rowgate.sources.files import names_matching, qualify_path
from rowgate.sources.scratch import materialize

_CAPTURE_SCHEMA = """path string, offset long, record_id string, url string, date string,
    http_headers string, payload_bytes long, payload_digest string"""
_REPORT_SCHEMA = """arc_path string, warc_path string, records long, revisits long, skipped_bytes long,
    ended_early boolean"""
_RECORD_SCHEMA = """path string, record_type string, record_id string, date string, url string,
    refers_to string, payload_digest string, http_headers string, payload binary"""
_READ_HEADERS = (
    "type",
    "record-id",
    "date",
    "target-uri",
    "refers-to",
    "payload-digest",
)
_BATCH_ROWS, _BATCH_BYTES = 2_000, 1 << 23


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Convert each plain or gzipped ARC file in ``source`` to a ``.warc.gz`` file in ``target``.

    HTTP and DNS captures become ``response`` records, other captures ``resource`` records, and the
    version block a ``metadata`` record. Record IDs are derived from the file path and offset, so a
    retried task writes identical bytes. ``target`` must not already contain files.

    Untruncated HTTP captures with payloads of at least ``min_revisit_bytes`` are deduplicated by
    payload: the first in ``precedence`` order keeps it, and the rest become ``revisit`` records.
    ``precedence`` may reference ``url``, ``date`` and ``http_headers``. Nulls sort last, and ties
    are broken by path and offset.

    Returns one row per file with ``arc_path``, ``warc_path``, the ``records`` and ``revisits``
    counts, ``skipped_bytes`` (bytes outside any record) and the ``ended_early`` flag.
    """
    target = qualify_path(spark, target)
    if names_matching(spark, f"{target}/*"):
        raise FileExistsError(f"{target} already holds files.")
    files = _list_files(spark, source)
    captures = materialize(_flat_map_files(files, _read_http_captures, _CAPTURE_SCHEMA))
    revisits = _find_revisits(
        captures.where(col("payload_bytes") >= min_revisit_bytes), precedence
    )

    def convert_file(file: dict) -> Iterator[tuple]:
        path = file["path"]
        originals_by_offset = {
            revisit["offset"]: revisit for revisit in file["revisits"] or ()
        }
        stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        warc_name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]}.warc.gz"
        type_counts: Counter[str] = Counter()
        with open_archive(path) as stream:
            reader = ArcReader(stream)
            records = _generate_warc_records(
                path, warc_name, reader, originals_by_offset, type_counts
            )
            write_archive(f"{target}/{warc_name}", records, gzip_level)
        corruption_stats = reader.skipped_bytes, reader.ended_early
        yield path, f"{target}/{warc_name}", type_counts.total(), type_counts[
            "revisit"
        ], *corruption_stats

    num_partitions = min(
        files.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    files_with_revisits = files.join(revisits, "path", "left").repartition(
        max(num_partitions, 1)
    )
    return materialize(
        _flat_map_files(files_with_revisits, convert_file, _REPORT_SCHEMA)
    )


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """Read the plain or gzipped WARC files in ``source``, returning one row per record.

    The columns are ``path``, ``record_type``, ``record_id``, ``date``, ``url``, ``refers_to``, the
    declared ``payload_digest``, ``http_headers`` and ``payload``. Missing headers are null, and
    revisit records have an empty payload. An empty directory produces no rows. A corrupt file
    raises an error.
    """

    def read_file(file: dict) -> Iterator[tuple]:
        with open_archive(file["path"]) as stream:
            for headers, block in read_records(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_headers, payload = split_http(block) if is_http else (b"", block)
                fields = [headers.get(f"warc-{name}") for name in _READ_HEADERS]
                yield file["path"], *fields, http_headers.decode(
                    "latin-1"
                ) or None, payload

    records = _flat_map_files(_list_files(spark, source), read_file, _RECORD_SCHEMA)
    return records.withColumn("date", try_to_timestamp("date"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    Non-revisit records resolve to themselves. ``original`` is null for a revisit that refers to a
    record missing from ``records``.
    """
    is_revisit = col("record_type") == "revisit"
    original_struct = struct(*columns)
    originals = (
        records.where(~is_revisit)
        .select(col("record_id").alias("refers_to"), original_struct.alias("original"))
        .dropDuplicates(["refers_to"])
    )
    revisits = records.where(is_revisit).drop("original")
    non_revisits = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "original", original_struct
    )
    return non_revisits.unionByName(
        spread_join(revisits, originals, ["refers_to"], "left")
    )


def _list_files(spark: SparkSession, source: str) -> DataFrame:
    """List file paths in size-balanced partitions without reading the file contents."""
    return spark.read.load(source, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )


def _flat_map_files(
    files: DataFrame, process_file: Callable[[dict], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``process_file`` to each file and emit its rows in Arrow batches of bounded size."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_struct_array()):
            for row in process_file(file.as_py()):
                rows.append(row)
                buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
                if len(rows) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files.mapInArrow(process_partition, schema)


def _read_http_captures(file: dict) -> Iterator[tuple]:
    path = file["path"]
    with open_archive(path) as stream:
        for record in ArcReader(stream):
            if _is_http(record) and not record.is_truncated:
                http_headers, payload = split_http(record.block)
                identifiers = (
                    _make_record_id(path, record.offset),
                    _encode_uri(record.url),
                    record.date,
                )
                content_fields = (
                    http_headers.decode("latin-1"),
                    len(payload),
                    digest(payload),
                )
                yield path, record.offset, *identifiers, *content_fields


def _find_revisits(captures: DataFrame, precedence: Column | str) -> DataFrame:
    """Return ``revisits`` per ``path``: each duplicate's offset and its original's identifiers."""
    captures = captures.withColumn("place", struct(isnull(precedence), precedence))
    identifiers = struct("record_id", "url", "date")
    duplicate_payloads = (
        captures.groupBy("payload_digest")
        .agg(
            min_by(identifiers, struct("place", "path", "offset")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    return (
        spread_join(
            captures, materialize(duplicate_payloads), ["payload_digest"], "inner"
        )
        .where(col("record_id") != col("original.record_id"))
        .groupBy("path")
        .agg(collect_list(struct("offset", "original.*")).alias("revisits"))
    )


def _generate_warc_records(
    path: str,
    warc_name: str,
    records: Iterable[ArcRecord],
    originals_by_offset: Mapping[int, dict],
    type_counts: Counter[str],
) -> Iterator[bytes]:
    """Yield a ``warcinfo`` record, then the converted ARC records, updating ``type_counts``."""
    warcinfo_id = _make_record_id(path, "warcinfo")
    for record in records:
        if not type_counts:
            warcinfo_headers = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": warcinfo_id,
                "WARC-Date": record.date,
                "WARC-Filename": warc_name,
                "Content-Type": "application/warc-fields",
            }
            yield serialize_record(
                warcinfo_headers,
                b"software: rowgate\r\nformat: WARC File Format 1.1\r\n",
            )
        headers, block = _arc_to_warc_record(
            record, originals_by_offset.get(record.offset)
        )
        headers |= {
            "WARC-Record-ID": _make_record_id(path, record.offset),
            "WARC-Warcinfo-ID": warcinfo_id,
        }
        type_counts[headers["WARC-Type"]] += 1
        yield serialize_record(headers, block)


def _arc_to_warc_record(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Convert an ARC record to WARC headers and a block, as a revisit if ``original`` is given."""
    record_type = "resource"
    content_type = record.content_type
    http_headers = b""
    payload = record.block
    if _is_http(record):
        record_type = "response"
        content_type = HTTP_RESPONSE
        http_headers, payload = split_http(record.block)
    elif record.url.startswith("dns:"):
        record_type = "response"
    elif record.url.startswith("filedesc:"):
        record_type = "metadata"
        content_type = "text/plain"
    headers = {
        "WARC-Type": record_type,
        "WARC-Date": record.date,
        "WARC-Target-URI": _encode_uri(record.url),
        "WARC-IP-Address": _valid_ip_or_none(record.ip),
        "WARC-Payload-Digest": None if record_type == "metadata" else digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        http_headers,
    )


def _is_http(record: ArcRecord) -> bool:
    return record.block.startswith(b"HTTP/")


def _make_record_id(path: str, fragment: int | str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{fragment}').urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=punctuation, errors="surrogateescape")


def _valid_ip_or_none(ip: str) -> str | None:
    try:
        return None if ipaddress.ip_address(ip).is_unspecified else ip
    except ValueError:
        return None
