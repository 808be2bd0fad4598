"""Tests for ARC and WARC handling. All archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowgate.llm.arc import ArcReader
from rowgate.llm.archives import convert_arc, read_warc, resolve_revisits
from rowgate.llm.warc import read_records, serialize_record
from tests.llm.support import assert_extra_columns_preserved, with_clashes
from tests.support import tuples

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    url, block, version=1, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    text = f"{version} 0 Test Crawler\nURL IP-address Archive-date\n".encode()
    return make_arc_record(
        "filedesc://crawl.arc", text, version, content_type="text/plain"
    )


def write(folder, **files):
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / f"{name}.arc").write_bytes(content)
    return str(folder)


@given(
    st.lists(
        st.binary() | st.just(make_arc_record("http://inner/", b"x") * 2), max_size=4
    )
)
def test_splits_concatenated_arc_versions_by_declared_length(blocks):
    content = b"".join(
        make_version_block(version)
        + b"".join(make_arc_record("http://a/", block, version) for block in blocks)
        for version in (2, 1)
    )
    reader = ArcReader(io.BytesIO(content))
    actual = [
        (r.content_type, r.block)
        for r in reader
        if content.startswith(b"http:", r.offset)
    ]
    assert actual == [("text/html", block) for block in blocks] * 2
    assert (reader.skipped_bytes, reader.ended_early) == (0, False)


@pytest.mark.parametrize("version", [1, 2])
def test_parses_headers_with_spaces_and_short_dates(version):
    raw_record = make_arc_record(
        "http://a/b c", b"x", version, "199611041421", "text/html; charset=x"
    )
    _, record = ArcReader(io.BytesIO(make_version_block(version) + raw_record))
    assert (record.url, record.date) == ("http://a/b c", "1996-11-04T14:21:00Z")
    assert record.content_type == "text/html; charset=x"


@given(st.lists(st.binary() | st.just(b"\r\n\r\nWARC/1.1\r\n"), max_size=4))
def test_warc_records_round_trip(blocks):
    content = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [block for _, block in read_records(io.BytesIO(content))] == blocks


@pytest.mark.parametrize(
    "content", [b"not a record\r\n", serialize_record({}, b"0123456789")[:-9]]
)
def test_corrupt_warc_file_raises(content):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content)))


def test_converts_each_arc_record_type_to_warc(spark, tmp_path):
    content = make_version_block(2) + make_arc_record(
        "http://a/é x", HTTP_OK_HEADER + b"\xff\x00", 2
    )
    content += make_arc_record(
        "dns:a", b"a. IN A 192.0.2.7", 2, content_type="text/dns"
    )
    content += make_arc_record("ftp://a/f", b"", 2, content_type="no-type")
    source = write(tmp_path / "in 100%", crawl=content)
    target = tmp_path / "out put"
    convert_arc(spark, source, str(target))
    (compressed,) = (path.read_bytes() for path in target.iterdir())
    records = list(read_records(gzip.open(io.BytesIO(compressed))))

    assert [
        (headers["warc-type"], headers["content-type"]) for headers, _ in records
    ] == [
        ("warcinfo", "application/warc-fields"),
        ("metadata", "text/plain"),
        ("response", "application/http;msgtype=response"),
        ("response", "text/dns"),
        ("resource", "application/octet-stream"),
    ]
    assert len({headers["warc-record-id"] for headers, _ in records}) == 5
    for headers, block in records:
        assert headers["warc-date"] == "1996-11-04T14:21:03Z"
        assert (
            headers["warc-block-digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    page_headers = records[2][0]
    assert page_headers["warc-target-uri"] == "http://a/%C3%A9%20x"
    assert page_headers["warc-ip-address"] == "192.0.2.7"
    assert page_headers["warc-payload-digest"].endswith(
        hashlib.sha256(b"\xff\x00").hexdigest()
    )
    assert zlib.decompressobj(31).decompress(compressed).count(b"WARC/1.1\r\n") == 1

    convert_arc(spark, source, str(tmp_path / "again"))
    assert [path.read_bytes() for path in (tmp_path / "again").iterdir()] == [
        compressed
    ]
    with pytest.raises(FileExistsError):
        convert_arc(spark, source, str(target))


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    large = b"L" * 100
    small = b"s" * 99
    huge = bytes(range(256)) * 40_000
    payloads = {"a": large, "b": small, "c": small, "d": huge, "e": huge, "f": b""}
    first = b"".join(
        make_arc_record(f"http://{name}", HTTP_OK_HEADER + body)
        for name, body in payloads.items()
    )
    second = (
        make_arc_record("http://g", b"HTTP/1.0 404 No\n\n" + large, 2, "19950101000000")
        * 2
    )
    source = write(
        tmp_path / "in",
        one=make_version_block(1) + first,
        two=gzip.compress(make_version_block(2) + second),
    )
    report = convert_arc(spark, source, str(tmp_path / "out"))
    assert tuples(report, "records", "revisits") == [(3, 1), (7, 2)]

    records = read_warc(spark, str(tmp_path / "out")).filter(
        col("url").startswith("http:")
    )
    resolved = resolve_revisits(with_clashes(records), "url", "payload")
    rows = resolved.collect()
    restored = {row.url[-1]: row.original.payload for row in rows}
    assert len(rows) == 8 and restored == payloads | {"g": large}
    revisits = [(r.url[-1], r.original.url[-1], r.payload) for r in rows if r.refers_to]
    assert sorted(revisits) == [("a", "g", b""), ("e", "d", b""), ("g", "g", b"")]
    assert_extra_columns_preserved(resolved, "original")


def test_reports_corruption_and_keeps_valid_records(spark, tmp_path):
    valid_record = make_arc_record("http://a/", HTTP_OK_HEADER + b"sound")
    corrupt_bytes = b"junk\nhttp://b/ - 20251399000000 x 3\n"
    source = write(
        tmp_path / "in",
        cut=make_version_block(1)
        + valid_record
        + b"http://c/ - 20250101 text/html 999999999999\nHTTP/1.0",
        junk=make_version_block(1) + corrupt_bytes + valid_record,
        packed=gzip.compress(make_version_block(1) + valid_record)
        + gzip.compress(valid_record)[:20],
    )
    report = (
        convert_arc(spark, source, str(tmp_path / "out")).orderBy("arc_path").collect()
    )
    actual = [(row.records, row.skipped_bytes, row.ended_early) for row in report]
    assert actual == [(3, 0, True), (2, len(corrupt_bytes), False), (2, 0, True)]
    assert b"WARC-Truncated" in gzip.decompress(
        Path(report[0].warc_path[5:]).read_bytes()
    )
    assert (
        read_warc(spark, str(tmp_path / "out"))
        .filter("payload = binary('sound')")
        .count()
        == 3
    )


def test_empty_folder_returns_no_rows(spark, tmp_path):
    source = write(tmp_path / "in")
    assert convert_arc(spark, source, str(tmp_path / "out")).isEmpty()
    assert read_warc(spark, source).isEmpty()
