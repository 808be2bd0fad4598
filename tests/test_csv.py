"""Tests for jobs that read CSV files. All lines, including malformed ones, are synthetic."""

import bz2
import gzip
import json
import logging
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index, unhex

from rowgate.functions.grading import QualityThresholds
from rowgate.operators.checks import QualityError
from rowgate.operators.rules import REASON_COLUMN
from rowgate.plans import csv_feeds_sql
from rowgate.plans.csv_feeds import (
    format_extras,
    load_by_header,
    load_with_extras,
    read_feed,
    refresh_from_csv,
)
from rowgate.plans.history import audit_logs, get_last_good_runs
from rowgate.plans.layers import QUARANTINE, TRUSTED, read_both_layers
from rowgate.schemas import CUSTOMER_COLUMNS, SALE_SCHEMA
from rowgate.sources.csv import parse_files, read_text
from rowgate.sources.csv_headers import HeaderMode
from rowgate.sources.lake import Lake
from rowgate.sources.run_logs import read_log_files
from rowgate.streaming.csv_folders import (
    build_csv_file_report,
    gate_csv_folder,
    read_gated_file_history,
    read_csv_file_log,
    watch_csv_folder,
)
from rowgate.streaming.ingest import HELD
from rowgate.streaming.ingest_sql import CSV_FILE_REPORT
from tests.odd_tables import BOM
from tests.support import (
    HEADER,
    assert_same_rows,
    make_customer_csv_line,
    get_query_plan,
    read_rows,
    run_sql,
    sale_line,
    settings,
    stopped_at_commit,
    tuples,
    write_csv,
)


class FullRefreshJob:
    """Runs a full refresh with all inputs and outputs under one directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.lake = Lake(spark, str(folder))

    def __call__(self, sales, customers=(), header=HEADER, **options):
        return refresh_from_csv(
            self.spark,
            write_csv(self.folder / "sales.csv", header, *sales),
            write_csv(
                self.folder / "customers.csv", ",".join(CUSTOMER_COLUMNS), *customers
            ),
            *(self.lake.location(name) for name in (TRUSTED, QUARANTINE, "logs")),
            **options,
        )

    def logs(self):
        return [
            json.loads(path.read_text())
            for path in sorted(self.folder.glob("logs/*.json"))
        ]


@pytest.fixture
def job(spark, tmp_path):
    return FullRefreshJob(spark, tmp_path)


@pytest.fixture(params=["small_dir", "odd_dir"])
def delivered(request, tmp_path):
    """Export both CSV line tables to hex-named files; return the data, sales and customer dirs."""
    data_dir = request.getfixturevalue(request.param)
    for table in ("sales_csv", "customers_csv"):
        rows = sorted(read_rows(data_dir, table), key=lambda row: row["line_no"])
        for name in {row["source_file"] for row in rows}:
            lines = (row["line"] for row in rows if row["source_file"] == name)
            write_csv(tmp_path / table / name.encode().hex(), *lines)
    return data_dir, str(tmp_path / "sales_csv"), str(tmp_path / "customers_csv")


def normalize_source_file(df):
    file_name = unhex(substring_index("source_file", "/", -1)).cast("string")
    return df.withColumn("source_file", file_name)


def test_full_refresh_validates_enriches_and_logs(job):
    sales = [sale_line(i, i) for i in range(1, 33)] + [
        sale_line(33, 2, status="cancelled")
    ]
    sales += [sale_line(i, "") for i in range(34, 41)] + [sale_line(41, 5, "-160.00")]
    customers = [make_customer_csv_line(i) for i in range(1, 33)] + [
        make_customer_csv_line(i, 9) for i in (2, 4, 6)
    ]
    job(sales, customers).raise_if_blocked()

    (log,) = job.logs()
    assert (log["input_rows"], log["trusted_rows"], log["quarantined_rows"]) == (
        41,
        33,
        8,
    )
    assert (log["rejection_rate"], log["status"]) == (19.51, "WARNING")
    assert log["rejections_by_reason"] == {
        "customer_id_null": 7,
        "total_amount_negative": 1,
    }
    assert "raw_line" not in job.lake.read(TRUSTED).columns
    email_counts = Counter(
        row.customer_email for row in job.lake.read(TRUSTED).collect()
    )
    assert email_counts == {"v1@shop.example": 29, "v9@shop.example": 4}


def test_empty_input_overwrites_both_layers(job):
    job([sale_line(1), sale_line(2, "")])
    log = job([]).log
    assert (log["rejection_rate"], log["rejections_by_reason"], log["status"]) == (
        0,
        {},
        "SUCCESS",
    )
    assert read_both_layers(job.lake).count() == 0


def test_run_folders_are_plain_parquet_with_exactly_that_runs_rows(spark, job):
    for ids in ([1, 2, 3], [4, 5], []):
        folders = job([sale_line(n) for n in ids]).folders()
        assert tuples(spark.read.parquet(*folders[TRUSTED]), "sale_id") == list(
            zip(ids)
        )
        assert spark.read.parquet(*folders[QUARANTINE]).isEmpty()


def test_keep_last_good_logs_blocked_runs_and_preserves_layers(spark, job):
    job([sale_line(i) for i in range(31)] + [sale_line(31, "")])
    with pytest.raises(QualityError, match="CRITICAL"):
        job([sale_line(1), sale_line(2, "")], keep_last_good=True).raise_if_blocked()
    with pytest.raises(QualityError, match="FAILED.*repeated_keys = 1"):
        job([sale_line(1)] * 3, keep_last_good=True).raise_if_blocked()

    assert job.lake.read(TRUSTED).count() == 31
    assert [log["rejection_rate"] for log in job.logs()] == [3.13, 50, 0]
    logs = read_log_files(spark, job.lake.location("logs"), "shop")
    assert audit_logs(logs).isEmpty()
    last_good = tuples(
        get_last_good_runs(logs), "last_status", "good_trusted_rows", "runs_since"
    )
    assert last_good == [("FAILED", 31, 2)]


def test_slow_run_logs_warning_without_changing_status(job, caplog):
    with caplog.at_level(logging.WARNING, "rowgate"):
        run = job([sale_line(1)], limits=QualityThresholds(slow_seconds=0))
    assert run.log["status"] == "SUCCESS"
    assert [message.startswith("The run took") for message in caplog.messages] == [True]


def test_translated_headers_can_be_read_by_position(job):
    header = "nr,kunde,ware,gruppe,menge,preis,summe,zahlung,stand,tag"
    run = job(
        [sale_line(1), sale_line(2, 1, "abc")],
        header=header,
        columns=HeaderMode.BY_POSITION,
    )
    assert tuples(run.stored.rows(), "sale_id", REASON_COLUMN) == [
        (None, "malformed_row"),
        (1, None),
    ]


def test_inferred_columns_pass_through(job):
    sales = [f"{sale_line(1)},web"]
    customers = [make_customer_csv_line(1)]
    job(sales, customers, header=f"{HEADER},channel", columns=HeaderMode.INFERRED)
    stored = tuples(job.lake.read(TRUSTED), "total_amount", "channel", "customer_state")
    assert stored == [(10.0, "web", "NV")]


@pytest.mark.parametrize("broadcast", [True, False])
def test_file_split_across_tasks_drops_only_first_header(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    lines = [sale_line(i) if i % 100 else HEADER for i in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        records = read_feed(
            spark, write_csv(tmp_path / "long.csv", *lines), SALE_SCHEMA
        )
    expected = [(i, None) if i % 100 else (None, HEADER) for i in range(1, 3000)]
    assert tuples(records, "sale_id", "raw_line") == tuples(expected)


def test_line_endings_compression_and_byte_order_marks(spark, tmp_path):
    contents = {
        "windows.csv": f"{HEADER}\r\n{sale_line(1)}\r\n\r\n".encode(),
        "unterminated.csv": f"{HEADER}\n{sale_line(2)}".encode(),
        "packed.csv.gz": gzip.compress(f"{HEADER}\n{sale_line(3)}\n".encode()),
        "marked.csv": f"{BOM}{HEADER}\n{sale_line(4)}".encode(),
        "nothing.csv": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    strict = read_feed(spark, str(tmp_path), SALE_SCHEMA, HeaderMode.STANDARD)
    by_name = read_feed(spark, str(tmp_path), SALE_SCHEMA, HeaderMode.BY_NAME)
    assert tuples(strict, "sale_id") == [(None,), (1,), (2,), (3,)]
    assert tuples(by_name, "sale_id") == [(1,), (2,), (3,), (4,)]


def test_compressed_and_uncompressed_files_parse_identically(spark, tmp_path):
    # Vary the length so that some file has about the same compressed and uncompressed size.
    for n in range(60):
        line = sale_line(n, status="x" * (n // 2 + 1))
        content = f"{BOM * (n % 2)}{HEADER}\n{line}\n".encode()
        for suffix, compress in (
            ("", bytes),
            (".gz", gzip.compress),
            (".bz2", bz2.compress),
        ):
            (tmp_path / f"é {n}+100%.csv{suffix}").write_bytes(compress(content))
    (tmp_path / "a.csv.deflate").write_bytes(
        zlib.compress(f"{HEADER}\n{sale_line(99)}".encode())
    )
    id_counts = Counter(
        n for (n,) in tuples(read_feed(spark, str(tmp_path), SALE_SCHEMA), "sale_id")
    )
    assert id_counts == {None: 90, 99: 1} | dict.fromkeys(range(0, 60, 2), 3)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("columns", [HeaderMode.STANDARD, HeaderMode.WITH_EXTRAS])
def test_parsing_requires_no_shuffle_sort_join_or_cache(
    spark, tmp_path, capsys, columns
):
    path = write_csv(tmp_path / "a.csv", HEADER, *map(sale_line, range(7)))
    parsed = parse_files(read_text(spark.read, path), SALE_SCHEMA, columns)
    assert not re.search(
        "Exchange|Sort|Join|InMemoryTable", get_query_plan(parsed, capsys)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert tuples(parsed.filter("NOT is_header"), "sale_id") == list(zip(range(7)))


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    line = sale_line(1).replace("Oak Tray", '"' + 'a,""' * 100_000 + '"')
    (record,) = read_feed(
        spark, write_csv(tmp_path / "a.csv", HEADER, line), SALE_SCHEMA
    ).collect()
    assert record["product"] == 'a,"' * 100_000


def test_full_refresh_matches_reference_sql(spark, lake, delivered):
    data_dir, *feed_paths = delivered
    run = refresh_from_csv(
        spark, *feed_paths, *map(lake.location, (TRUSTED, QUARANTINE, "logs"))
    )
    expected = run_sql(data_dir, csv_feeds_sql.LAYERS_FROM_CSV)
    assert_same_rows(read_both_layers(lake).select(expected.column_names), expected)
    assert run.log["input_rows"] == len(expected)


def test_load_by_header_matches_reference_sql(lake, delivered):
    data_dir, sales_path, _ = delivered
    expected = run_sql(data_dir, csv_feeds_sql.RECORDS_BY_HEADER)
    assert_same_rows(normalize_source_file(load_by_header(lake, sales_path)), expected)


def test_load_with_extras_matches_reference_sql(lake, delivered):
    data_dir, *feed_paths = delivered
    load_with_extras(lake, *feed_paths)
    expected = run_sql(data_dir, csv_feeds_sql.LAYERS_WITH_EXTRAS)
    actual = read_both_layers(lake)
    actual = normalize_source_file(actual.withColumn("extras", format_extras(actual)))
    assert_same_rows(actual.select(expected.column_names), expected)


def test_extra_columns_evolve_schema_without_overwriting_existing_columns(
    lake, tmp_path
):
    customers_path = write_csv(
        tmp_path / "people.csv", ",".join(CUSTOMER_COLUMNS), make_customer_csv_line(1)
    )
    edge_case_header = (
        "Customer_City,extra_customer_city,a.`b`,,raw_line,RAW_LINE,extras"
    )
    loads = [
        (f"{HEADER}, Channel", f"{sale_line(1)},web"),
        (
            f"{edge_case_header},{HEADER}",
            *(f"1,2,3,4,5,6,7,{sale_line(2, n)}" for n in (1, "")),
            "cut",
        ),
    ]
    for i, lines in enumerate(loads):
        load_with_extras(lake, write_csv(tmp_path / f"{i}.csv", *lines), customers_path)
    df = read_both_layers(lake)
    expected_extras = (
        "a.`b`=3;customer_city=1;extra_customer_city=2;extras=7;raw_line=5"
    )
    assert tuples(
        df, "sale_id", "channel", "customer_city", format_extras(df), "raw_line"
    ) == [
        (None, None, None, None, "cut"),
        (1, "web", "Norvale", "channel=web", None),
        (2, None, None, expected_extras, None),
        (2, None, "Norvale", expected_extras, None),
    ]


def simulate_gate_decisions(data_dir):
    """Yield the expected quality gate result for each sales file, processed in name order."""
    records = run_sql(data_dir, f"FROM {csv_feeds_sql.CSV_SALES}").to_pylist()
    customer_ids = run_sql(data_dir, f"FROM {csv_feeds_sql.CSV_CUSTOMERS}")[
        "customer_id"
    ].to_pylist()
    published_ids = set()
    for name in sorted(
        {row["source_file"] for row in read_rows(data_dir, "sales_csv")}
    ):
        file_rows = [row for row in records if row["source_file"] == name]
        valid_rows = [row for row in file_rows if row[REASON_COLUMN] is None]
        id_counts, rejected = Counter(row["sale_id"] for row in valid_rows), len(
            file_rows
        ) - len(valid_rows)
        duplicate_counts = sum(count > 1 for count in id_counts.values()), len(
            published_ids & id_counts.keys()
        )
        rate = 100 * rejected / max(len(file_rows), 1)
        rate_status = "CRITICAL" if rate > 30 else "WARNING" if rate > 5 else "SUCCESS"
        status = "FAILED" if any(duplicate_counts) else rate_status
        published_rows = valid_rows if status in ("SUCCESS", "WARNING") else []
        published_ids.update(row["sale_id"] for row in published_rows)
        unmatched = sum(
            row["customer_id"] not in customer_ids for row in published_rows
        )
        yield name, len(file_rows), rejected, rate, *duplicate_counts, status, len(
            published_rows
        ), unmatched


def test_quality_gate_matches_sequential_simulation(lake, delivered):
    data_dir, *feed_paths = delivered
    files = sorted(Path(feed_paths[0]).iterdir())
    for mtime, path in enumerate(files):
        os.utime(path, (mtime, mtime))
    gate_csv_folder(
        lake, *feed_paths, maxFilesPerTrigger=len(files) // 2 + 1
    ).awaitTermination()
    assert_same_rows(
        normalize_source_file(read_gated_file_history(lake)),
        simulate_gate_decisions(data_dir),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_quality_gate_holds_duplicate_and_critical_files_and_continues(lake, tmp_path):
    customers_path = write_csv(
        tmp_path / "people.csv", ",".join(CUSTOMER_COLUMNS), make_customer_csv_line(1)
    )

    def write_and_ingest(**ids_by_file):
        for name, ids in ids_by_file.items():
            write_csv(tmp_path / "in" / name, HEADER, *map(sale_line, ids))
        gate_csv_folder(lake, str(tmp_path / "in"), customers_path).awaitTermination()

    with stopped_at_commit(published=True):
        write_and_ingest(a=[1, ""], b=[1, 2], c=[2, 3], d=[4, "bad"], e=[5, 5], f=[])
    write_and_ingest(g=[""], h=[4, 5])
    history = tuples(
        read_gated_file_history(lake), "source_file", "status", "published_before"
    )
    assert [(name[-1], *result) for name, *result in history] == [
        ("a", "SUCCESS", 0),
        ("b", "FAILED", 1),
        ("c", "SUCCESS", 0),
        ("d", "CRITICAL", 0),
        ("e", "FAILED", 0),
        ("f", "SUCCESS", 0),
        ("g", "FAILED", 1),
        ("h", "SUCCESS", 0),
    ]
    assert tuples(read_both_layers(lake), "sale_id") == list(zip([None, 1, 2, 3, 4, 5]))
    assert (lake.read(HELD).count(), lake.last_log()["run_no"]) == (7, 2)


def test_later_batch_does_not_reread_customer_files(lake, tmp_path):
    customers_path = tmp_path / "people.csv.gz"
    customers_path.write_bytes(
        gzip.compress(
            f"{','.join(CUSTOMER_COLUMNS)}\n{make_customer_csv_line(1)}".encode()
        )
    )
    for i in range(2):
        os.utime(customers_path, (1, 1))
        write_csv(tmp_path / f"in/{i}.csv", HEADER, sale_line(i))
        watch_csv_folder(
            lake, str(tmp_path / "in"), str(customers_path)
        ).awaitTermination()
        customers_path.write_bytes(b"?" * customers_path.stat().st_size)
    assert tuples(lake.read(TRUSTED), "customer_city") == [("Norvale",)] * 2


def test_watch_csv_folder_matches_reference_sql(lake, delivered):
    data_dir, *feed_paths = delivered
    expected = run_sql(data_dir, CSV_FILE_REPORT)
    watch_csv_folder(
        lake, *feed_paths, maxFilesPerTrigger=len(expected) // 2 + 1
    ).awaitTermination()
    assert lake.last_log()["run_no"] == 2
    assert_same_rows(
        build_csv_file_report(normalize_source_file(read_csv_file_log(lake))), expected
    )


def test_only_new_sales_files_trigger_a_batch(lake, tmp_path):
    def process_available_files():
        watch_csv_folder(
            lake, str(tmp_path / "in"), str(tmp_path / "people")
        ).awaitTermination()
        return lake.last_log()["run_no"]

    (tmp_path / "in").mkdir()
    write_csv(
        tmp_path / "people/a.csv", ",".join(CUSTOMER_COLUMNS), make_customer_csv_line(1)
    )
    assert (
        process_available_files() == 0
        and build_csv_file_report(read_csv_file_log(lake)).isEmpty()
    )
    write_csv(tmp_path / "in/north/a.csv", HEADER, sale_line(1))
    assert process_available_files() == 1
    write_csv(
        tmp_path / "people/b.csv",
        ",".join(CUSTOMER_COLUMNS),
        make_customer_csv_line(1, 2),
    )
    assert process_available_files() == 1
    write_csv(tmp_path / "in/south/a.csv", HEADER, sale_line(2))
    assert process_available_files() == 2
    stored = tuples(lake.read(TRUSTED), "sale_id", "customer_email")
    assert stored == [(1, "v1@shop.example"), (2, "v2@shop.example")]


def test_watch_csv_folder_reads_translated_headers_by_position(lake, tmp_path):
    write_csv(tmp_path / "in/a.csv", HEADER.replace("product", "ware"), sale_line(1))
    customers_path = write_csv(
        tmp_path / "people.csv", "nr,name,post,ort,land,tag", make_customer_csv_line(1)
    )
    feed_paths = str(tmp_path / "in"), customers_path
    watch_csv_folder(
        lake, *feed_paths, columns=HeaderMode.BY_POSITION
    ).awaitTermination()
    assert tuples(lake.read(TRUSTED), "product", "customer_city") == [
        ("Oak Tray", "Norvale")
    ]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_rejects_output_path_inside_watched_folder(lake, tmp_path, scheme):
    with pytest.raises(ValueError, match="watched folder"):
        watch_csv_folder(lake, scheme + lake.root, str(tmp_path / "people"))
