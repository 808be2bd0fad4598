"""Streaming queries must produce the same tables regardless of batch boundaries and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from rowgate.plans.customers import CUSTOMERS
from rowgate.plans.deliveries import filter_trigger_events
from rowgate.plans.layers import MONTH, TRUSTED, read_both_layers
from rowgate.schemas import SALE_COLUMNS
from rowgate.sources.lake import Lake
from rowgate.sources.tables import load, load_stream
from rowgate.streaming import (
    ingest,
    ingest_sql,
    merges,
    merges_sql,
    monitors,
    monitors_sql,
    uploads,
    uploads_sql,
)
from tests.support import (
    assert_same_rows,
    make_correction,
    get_data_files,
    run_sql,
    sale,
    settings,
    corrupt_parquet_data,
    stopped_at_commit,
    tuples,
    version,
    write_table,
)


def run_with_restarts(start_query):
    """Interrupt the query once just after a batch commit and once just before, then complete it."""
    with stopped_at_commit(published=True):
        start_query().awaitTermination()
    with stopped_at_commit():
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.fixture
def file_by_file(spark, odd_dir):
    return lambda table_name: load_stream(
        spark, odd_dir, table_name, maxFilesPerTrigger=1
    )


@pytest.fixture
def read_versions(spark, odd_dir):
    return lambda: load(spark, odd_dir, "customer_versions")


@pytest.mark.parametrize(
    ("start", "inputs", "table", "statement"),
    [
        (
            monitors.start_daily_revenue,
            ["raw_sales"],
            monitors.DAILY_REVENUE,
            monitors_sql.DAILY_REVENUE,
        ),
        (
            monitors.start_rejection_windows,
            ["raw_sales"],
            monitors.WINDOWS,
            monitors_sql.REJECTION_WINDOWS,
        ),
        (
            merges.start_customer_upsert,
            ["customer_versions"],
            CUSTOMERS,
            merges_sql.CUSTOMERS_WITH_VERSION_COUNTS,
        ),
        (
            merges.start_correction_match,
            ["raw_sales", "sale_corrections"],
            merges.MATCHES,
            merges_sql.CORRECTION_MATCHES,
        ),
    ],
    ids=["revenue", "windows", "customers", "matches"],
)
def test_output_table_is_correct_after_restarts(
    lake, odd_dir, file_by_file, start, inputs, table, statement
):
    run_with_restarts(lambda: start(lake, *map(file_by_file, inputs)))
    assert lake.last_log()["run_no"] == 3
    assert_same_rows(lake.read(table), run_sql(odd_dir, statement))


def test_customer_upsert_rewrites_only_affected_file(spark, lake, tmp_path):
    def upsert_batch(rows):
        write_table(tmp_path, "customer_versions", rows)
        versions_stream = load_stream(spark, str(tmp_path), "customer_versions")
        merges.start_customer_upsert(lake, versions_stream).awaitTermination()
        return get_data_files(lake.read(CUSTOMERS))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files_before = upsert_batch([version(n) for n in range(100)])
    files_after = upsert_batch([version(5, city="Westmoor"), version(100)])
    assert len(files_before) == 8 and len(files_before - files_after) == 1
    expected = [(5, "Westmoor", 2) if n == 5 else (n, "Norvale", 1) for n in range(101)]
    assert (
        tuples(lake.read(CUSTOMERS), "customer_id", "city", "versions_seen") == expected
    )


def test_backlog_is_split_into_micro_batches_by_default(
    spark, lake, odd_dir, monkeypatch
):
    monkeypatch.setattr("rowgate.sources.tables.BATCH_BYTES", 1)
    monitors.start_daily_revenue(
        lake, load_stream(spark, odd_dir, "raw_sales")
    ).awaitTermination()
    assert lake.last_log()["run_no"] == 3


def test_requests_and_bursts_are_correct_after_restarts(lake, odd_dir, file_by_file):
    run_with_restarts(
        lambda: uploads.start_bursts_stream(
            lake, filter_trigger_events(file_by_file("storage_events"))
        )
    )
    reference_queries = {
        uploads.REQUESTS: uploads_sql.RUN_REQUESTS,
        uploads.BURSTS: uploads_sql.UPLOAD_BURSTS,
    }
    for table, statement in reference_queries.items():
        assert_same_rows(
            lake.read(table).drop(uploads.EVENT_MONTH), run_sql(odd_dir, statement)
        )


def test_ingest_output_is_correct_after_restarts(
    lake, odd_dir, file_by_file, read_versions
):
    run_with_restarts(
        lambda: ingest.start_ingest(lake, file_by_file("raw_sales"), read_versions)
    )
    assert_same_rows(
        read_both_layers(lake), run_sql(odd_dir, ingest_sql.FILE_ARRIVAL_INGEST)
    )


def test_quality_gate_evaluates_whole_file_across_batches(
    spark, lake, odd_dir, file_by_file, read_versions
):
    sales_stream = file_by_file("raw_sales")
    run_with_restarts(
        lambda: ingest.start_gated_ingest(lake, sales_stream, read_versions)
    )
    file_runs_df = lake.read(ingest.FILE_RUNS)
    expected = run_sql(odd_dir, ingest_sql.FILE_ARRIVAL_GATED_RUNS)
    assert_same_rows(file_runs_df, expected.drop_columns("published_rows"))

    sales_df = load(spark, odd_dir, "raw_sales")
    passed_files_df = file_runs_df.filter(col("status").isin("SUCCESS", "WARNING"))
    for actual_df, how in (
        (read_both_layers(lake), "left_semi"),
        (lake.read(ingest.HELD), "left_anti"),
    ):
        expected_df = sales_df.join(passed_files_df, "source_file", how)
        assert tuples(actual_df, *sales_df.columns) == tuples(
            expected_df, *sales_df.columns
        )


def assert_sales_deduplicated(result_df, sales_df):
    assert tuples(result_df, *SALE_COLUMNS) == tuples(
        sales_df.select(*SALE_COLUMNS).distinct()
    )
    assert set(tuples(result_df)) <= set(tuples(sales_df))


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_stream_sale_dedup(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = merges.stream_sale_dedup(spark, data_dir)
    assert_sales_deduplicated(result_df, load(spark, data_dir, "raw_sales"))


def test_deduplicates_sales_across_restarts(spark, lake, odd_dir, file_by_file):
    run_with_restarts(lambda: merges.start_sale_dedup(lake, file_by_file("raw_sales")))
    result_df = lake.read(merges.DISTINCT_SALES).drop(MONTH)
    assert_sales_deduplicated(result_df, load(spark, odd_dir, "raw_sales"))


def test_small_batch_dedup_skips_files_without_matching_ids(spark, lake, tmp_path):
    def deduplicate_batch(*sale_ids):
        write_table(tmp_path, "raw_sales", [sale(n) for n in sale_ids])
        sales_stream = load_stream(spark, str(tmp_path), "raw_sales")
        merges.start_sale_dedup(lake, sales_stream).awaitTermination()
        return lake.read(merges.DISTINCT_SALES)

    initial_files = get_data_files(deduplicate_batch(1, 2))
    for unrelated_file in get_data_files(deduplicate_batch(500, 501)) - initial_files:
        corrupt_parquet_data(unrelated_file)
    result_df = deduplicate_batch(2, 1000).filter("sale_id < 500 OR sale_id > 501")
    assert tuples(result_df, "sale_id") == [(1,), (2,), (1000,)]


def test_ingest_reloads_customers_for_each_batch(spark, lake, tmp_path):
    data_dir = str(tmp_path)
    for batch_id, city in enumerate(("Norvale", "Westmoor")):
        write_table(data_dir, "customer_versions", [version(1, city=city)])
        write_table(data_dir, "raw_sales", [sale(batch_id)])
        if batch_id == 0:
            sales_stream = load_stream(spark, data_dir, "raw_sales")
            query = ingest.start_ingest(
                lake,
                sales_stream,
                lambda: load(spark, data_dir, "customer_versions"),
                "100 milliseconds",
            )
        query.processAllAvailable()
    query.stop()
    cities = tuples(lake.read(TRUSTED), "sale_id", "customer_city")
    assert cities == [(0, "Norvale"), (1, "Westmoor")]


def test_late_event_merges_adjacent_bursts(spark, lake, tmp_path):
    start_time = datetime(2025, 1, 31, 23, 55)
    detail = {
        "bucket": {"name": "lake-main"},
        "object": {"key": "raw/sales/a/x.csv", "size": 5},
    }
    base_event = {
        "event_source": "storage",
        "detail_type": "Object Created",
        "detail": detail,
    }
    for minutes, expected_counts in (([0, 20], [(1,), (1,)]), ([10, 20], [(3,)])):
        events = [
            {
                "event_id": f"e{minute}",
                "event_time": start_time + timedelta(minutes=minute),
            }
            for minute in minutes
        ]
        write_table(
            tmp_path, "storage_events", [base_event | event for event in events]
        )
        events_stream = filter_trigger_events(
            load_stream(spark, str(tmp_path), "storage_events")
        )
        uploads.start_bursts_stream(lake, events_stream).awaitTermination()
        assert tuples(lake.read(uploads.BURSTS), "trigger_count") == expected_counts


@pytest.mark.parametrize("order", [1, -1])
def test_correction_matches_across_months_in_either_arrival_order(
    spark, lake, tmp_path, order
):
    rows_by_table = {
        "raw_sales": [sale(1, None, arrived_at=datetime(2025, 3, 28))],
        "sale_corrections": [make_correction(5, 1, datetime(2025, 4, 4))],
    }
    for table_name in rows_by_table:
        write_table(tmp_path, table_name, [])
    for table_name in list(rows_by_table)[::order]:
        write_table(tmp_path, table_name, rows_by_table[table_name])
        streams = (load_stream(spark, str(tmp_path), table) for table in rows_by_table)
        merges.start_correction_match(lake, *streams).awaitTermination()
    assert tuples(lake.read(merges.MATCHES), "sale_id", "correction_id") == [(1, 5)]


def test_checkpoint_mismatch_raises_instead_of_being_treated_as_replay(
    spark, lake, tmp_path, odd_dir
):
    sales_stream = load_stream(spark, odd_dir, "raw_sales")
    monitors.start_daily_revenue(lake, sales_stream).awaitTermination()
    reopened_lake = Lake(spark, lake.root, checkpoints=str(tmp_path / "elsewhere"))
    with pytest.raises(StreamingQueryException, match="not the one that filled"):
        monitors.start_daily_revenue(reopened_lake, sales_stream).awaitTermination()
