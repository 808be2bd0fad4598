"""Tests that batch jobs are idempotent and safe to retry after an interruption."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rowgate.operators.checks import QualityError
from rowgate.operators.rules import REASON_COLUMN, at_most
from rowgate.plans import corrections, customers, history
from rowgate.plans.layers import (
    DELIVERY_KEY,
    MONTH,
    QUARANTINE,
    TRUSTED,
    Layers,
    read_both_layers,
    split_sales,
)
from rowgate.plans.loads import backfill, incremental_load, load_new_sales
from rowgate.plans.refresh import refresh, refresh_without_repeats, replace_layers
from rowgate.plans.sales import (
    Q4_START,
    arrived_before,
    get_current_versions,
    enrich_sales,
    filter_valid_sales,
)
from rowgate.sources.tables import load
from tests.support import (
    make_correction,
    get_data_files,
    make_table_df,
    sale,
    stopped_at_commit,
    tuples,
    version,
    write_table,
)


@pytest.fixture
def versions(spark):
    return make_table_df(spark, "customer_versions", [version(1)])


def make_sales_df(spark, *rows):
    return make_table_df(spark, "raw_sales", list(rows))


def make_corrections_df(spark, *rows):
    return make_table_df(spark, "sale_corrections", list(rows))


def test_only_successful_refresh_is_published(spark, lake, versions):
    assert refresh(lake, make_sales_df(spark, sale(1)), versions).log["published"]
    blocked_cases = {"FAILED": [sale(2), sale(2)], "CRITICAL": [sale(2), sale(3, None)]}
    for status, rows in blocked_cases.items():
        refresh(lake, make_sales_df(spark, *rows), versions)
        assert (lake.last_log()["status"], lake.last_log()["published"]) == (
            status,
            False,
        )
    with stopped_at_commit():
        refresh(lake, make_sales_df(spark, sale(4)), versions)
    assert tuples(read_both_layers(lake), "sale_id") == [(1,)]

    assert refresh(lake, make_sales_df(spark, sale(4)), versions).log["run_no"] == 4
    assert tuples(read_both_layers(lake), "sale_id") == [(4,)]


def test_quarantining_duplicates_allows_refresh_to_publish(spark, lake, versions):
    sales = make_sales_df(spark, sale(1), sale(1), sale(2), sale(3))
    log = refresh_without_repeats(lake, sales, versions).log
    assert (log["published"], log["rejections_by_reason"]) == (
        True,
        {"sale_id_repeated": 1},
    )
    assert not refresh_without_repeats(lake, sales.union(sales)).log["published"]


def test_row_count_mismatch_blocks_publishing(spark, lake):
    layers = split_sales(make_sales_df(spark, sale(1), sale(2)))
    with pytest.raises(QualityError, match="unaccounted_rows = 1"):
        replace_layers(
            lake, Layers(layers.source, layers.trusted.limit(1), layers.quarantine)
        )
    assert (lake.last_log()["status"], lake.tables()) == ("FAILED", {})


def test_load_appends_each_sale_once_without_rewriting_files(spark, lake, versions):
    sales = make_sales_df(spark, sale(1), sale(2, None), sale(3, arrived_at=Q4_START))
    load_new_sales(lake, sales, versions, Q4_START)
    initial_files = set(read_both_layers(lake).inputFiles())
    assert load_new_sales(lake, sales, versions, Q4_START) is None
    with stopped_at_commit():
        load_new_sales(lake, sales, versions)
    assert load_new_sales(lake, sales, versions).log["input_rows"] == 1
    assert load_new_sales(lake, sales, versions) is None
    assert tuples(read_both_layers(lake), "sale_id", "load_no") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert initial_files < set(read_both_layers(lake).inputFiles())


def test_new_deliveries_are_loaded_regardless_of_arrival_time(spark, lake, versions):
    rows = [
        sale(1),
        sale(2, source_file="same time.csv"),
        sale(3, source_file="future.csv", arrived_at=datetime(2999, 1, 1)),
        sale(4, source_file="past.csv", arrived_at=datetime(2020, 1, 1)),
    ]
    for count in range(1, 5):
        assert (
            load_new_sales(lake, make_sales_df(spark, *rows[:count]), versions).log[
                "input_rows"
            ]
            == 1
        )
    assert tuples(read_both_layers(lake), "sale_id", "load_no") == [
        (n, n) for n in range(1, 5)
    ]


@pytest.mark.parametrize(
    "job", [corrections.merge_corrections, corrections.reprocess_quarantine]
)
def test_load_skips_sales_superseded_by_corrections(spark, lake, versions, job):
    rows = [sale(1), sale(2, None, source_file="newest.csv", arrived_at=Q4_START)]
    replace_layers(lake, split_sales(make_sales_df(spark, *rows), versions))
    job(lake, make_corrections_df(spark, make_correction(1, 2, total="4.00")), versions)
    assert load_new_sales(lake, make_sales_df(spark, *rows), versions) is None
    redelivered = make_sales_df(spark, *rows, sale(2, source_file="again.csv"))
    assert load_new_sales(lake, redelivered, versions).log["superseded_rows"] == 1
    assert tuples(read_both_layers(lake), "sale_id", "total_amount") == [
        (1, 10),
        (2, 4),
    ]


def test_correction_rewrites_only_affected_partition(spark, lake):
    sales = make_sales_df(
        spark, *(sale(n, sale_date=date(2025, n % 12 + 1, 1)) for n in range(36))
    )
    replace_layers(lake, split_sales(sales), MONTH)
    initial_files = get_data_files(lake.read(TRUSTED))
    corrections.merge_corrections(
        lake, make_corrections_df(spark, make_correction(1, 2, total="4.00"))
    )
    (rewritten,) = initial_files - get_data_files(lake.read(TRUSTED))
    assert rewritten.parent.name == f"{MONTH}=2025-03"
    assert tuples(lake.read(TRUSTED), "sale_id", *DELIVERY_KEY) == tuples(
        sales, "sale_id", *DELIVERY_KEY
    )


def test_load_number_is_preserved_when_earlier_loads_are_empty(spark, tmp_path):
    write_table(tmp_path, "raw_sales", [sale(1, arrived_at=Q4_START)])
    write_table(tmp_path, "customer_versions", [])
    assert tuples(incremental_load(spark, str(tmp_path)), "sale_id", "load_no") == [
        (1, 3)
    ]


def test_backfill_drops_emptied_partition_and_preserves_others(spark, lake):
    sales = make_sales_df(
        spark, sale(1, None), sale(2, None, sale_date=date(2025, 4, 1))
    )
    replace_layers(lake, split_sales(sales), MONTH)
    _, april_partition = lake.tables()[QUARANTINE].folders
    with stopped_at_commit():
        backfill(lake, sales, "2024-12", "2025-03", rules=[])
    assert lake.read(QUARANTINE).count() == 2
    for _ in range(2):
        backfill(lake, sales, "2024-12", "2025-03", rules=[])
        assert tuples(read_both_layers(lake), "sale_id", REASON_COLUMN) == [
            (1, None),
            (2, "customer_id_null"),
        ]
        assert list(lake.tables()[QUARANTINE].folders) == [april_partition]


@pytest.mark.parametrize("first_run", ["load", "refresh"])
def test_backfill_defers_new_sales_to_next_load(spark, lake, versions, first_run):
    initial_sales = make_sales_df(spark, sale(1))
    if first_run == "load":
        load_new_sales(lake, initial_sales, versions, partition_by=MONTH)
    else:
        refresh(lake, initial_sales, versions, partition_by=MONTH)
    late_rows = [
        sale(n, sale_date=date(2025, n, 1), arrived_at=Q4_START) for n in (3, 4)
    ]
    sales = initial_sales.union(make_sales_df(spark, *late_rows))
    backfill(lake, sales, "2025-03", "2025-03", versions=versions)
    load_new_sales(lake, sales, versions, partition_by=MONTH)
    assert tuples(read_both_layers(lake), "sale_id") == [(1,), (3,), (4,)]


@pytest.mark.parametrize(
    "months", [("2025-05", "2025-03"), ("2025-13", "2026-01"), ("", "")]
)
def test_backfill_rejects_invalid_month_range(spark, lake, months):
    with pytest.raises(ValueError):
        backfill(lake, make_sales_df(spark), *months)


def test_merge_corrections_is_idempotent_and_ignores_stale_corrections(
    spark, lake, versions
):
    sales = make_sales_df(spark, sale(1, None), sale(1), sale(2), sale(None))
    replace_layers(lake, split_sales(sales, versions))
    corrections_df = make_corrections_df(
        spark,
        make_correction(1, 1),
        make_correction(2, 2, total="-1"),
        make_correction(3, 9),
        make_correction(4, None),
    )
    stale_df = make_corrections_df(
        spark, make_correction(5, 1, datetime(2025, 1, 1), total="-7")
    )
    with stopped_at_commit():
        corrections.merge_corrections(lake, corrections_df, versions)
    assert tuples(read_both_layers(lake), *sales.columns) == tuples(sales)

    for batch_df in (corrections_df, corrections_df.union(stale_df)):
        corrections.merge_corrections(lake, batch_df, versions)
        assert tuples(
            read_both_layers(lake), "sale_id", "origin", REASON_COLUMN, "customer_state"
        ) == [
            (None, None, None, "NV"),
            (1, "replaced", None, "NV"),
            (2, "replaced", "total_amount_negative", None),
            (9, "inserted", None, "NV"),
        ]
        assert tuples(lake.read(corrections.KEYLESS_CORRECTIONS), "correction_id") == [
            (4,)
        ]
    assert corrections.merge_corrections(lake, stale_df)["rows_added"] == 0


def test_backfill_preserves_corrections(spark, lake, versions):
    sales = make_sales_df(spark, sale(1), sale(2), sale(3))
    correction_rows = make_correction(
        2, 1, sale_date=date(2025, 6, 1)
    ), make_correction(3, 2, total="40")
    stale_df = make_corrections_df(
        spark, make_correction(1, 1, sale_date=date(2025, 5, 1))
    )
    load_new_sales(lake, sales, versions, partition_by=MONTH)
    corrections.merge_corrections(
        lake, make_corrections_df(spark, *correction_rows), versions
    )
    for _ in range(2):
        backfill(
            lake,
            sales,
            "2025-03",
            "2025-03",
            [at_most("total_amount", 20, "much")],
            versions,
        )
        assert tuples(
            read_both_layers(lake),
            "sale_id",
            MONTH,
            "total_amount",
            REASON_COLUMN,
            "load_no",
        ) == [
            (1, "2025-06", 10, None, None),
            (2, "2025-03", 40, "much", None),
            (3, "2025-03", 10, None, 1),
        ]
    assert corrections.merge_corrections(lake, stale_df)["rows_added"] == 0


def test_loads_and_corrections_apply_custom_rules(spark, lake, versions):
    rules = [at_most("total_amount", 5, "too_much")]
    load_new_sales(lake, make_sales_df(spark, sale(1), sale(2)), versions, rules=rules)
    corrections_df = make_corrections_df(
        spark, make_correction(1, 1, total="5"), make_correction(2, 2, total="6")
    )
    for job in (corrections.reprocess_quarantine, corrections.merge_corrections):
        job(lake, corrections_df, versions, rules)
        assert tuples(read_both_layers(lake), "sale_id", REASON_COLUMN) == [
            (1, None),
            (2, "too_much"),
        ]


def test_reprocess_quarantine_releases_sale_only_once(spark, lake):
    sales = make_sales_df(
        spark, sale(1, None), sale(1, None), sale(2, None), sale(2), sale(3, None)
    )
    replace_layers(lake, split_sales(sales), MONTH)
    corrections_df = make_corrections_df(
        spark, make_correction(1, 1, total="7"), make_correction(2, 2)
    )
    for expected_released in (1, 0):
        decisions = corrections.reprocess_quarantine(lake, corrections_df)
        assert decisions.filter("outcome = 'released'").count() == expected_released
        trusted = tuples(lake.read(TRUSTED), "sale_id", "total_amount")
        assert trusted == [(1, Decimal(7)), (2, Decimal(10))]
        quarantined = tuples(lake.read(QUARANTINE), "sale_id", REASON_COLUMN)
        assert quarantined == [(2, "customer_id_null"), (3, "customer_id_null")]


def test_out_of_order_customer_upserts_match_full_recompute(spark, lake, odd_dir):
    versions = load(spark, odd_dir, "customer_versions")
    before_q4 = arrived_before(Q4_START)
    customers.upsert_customers(lake, versions.filter(~before_q4))
    initial_rows = tuples(lake.read(customers.CUSTOMERS))
    with stopped_at_commit():
        customers.upsert_customers(lake, versions.filter(before_q4))
    assert tuples(lake.read(customers.CUSTOMERS)) == initial_rows
    customers.upsert_customers(lake, versions.filter(before_q4))
    assert customers.upsert_customers(lake, versions).isEmpty()
    expected = get_current_versions(versions.filter("customer_id IS NOT NULL"))
    assert tuples(lake.read(customers.CUSTOMERS)) == tuples(expected)


@pytest.mark.parametrize("mark_known", [True, False])
def test_reenrich_matches_full_recompute(spark, lake, odd_dir, mark_known):
    sales = load(spark, odd_dir, "raw_sales")
    versions = load(spark, odd_dir, "customer_versions")
    initial_versions = versions.filter(arrived_before(Q4_START))
    replace_layers(lake, split_sales(sales, initial_versions, mark_known=mark_known))
    assert not customers.reenrich(lake, versions).isEmpty()
    expected = enrich_sales(filter_valid_sales(sales), versions, mark_known)
    assert tuples(lake.read(TRUSTED)) == tuples(expected)
    assert customers.reenrich(lake, versions).isEmpty()


def test_load_history_does_not_duplicate_logs(spark, lake, odd_dir):
    logs = load(spark, odd_dir, "run_logs")
    history.load_history(lake, logs.filter("log_key < 'logs/3'"))
    history.load_history(lake, logs)
    loaded = lake.read(history.HISTORY)
    unreadable = lake.read(history.UNREADABLE)
    keys = loaded.select("log_key").union(unreadable.select("log_key"))
    assert tuples(keys) == tuples(logs, "log_key")
    assert unreadable.exceptAll(logs).isEmpty()
    assert dict(loaded.dtypes)["rejections_by_reason"] == "map<string,bigint>"
