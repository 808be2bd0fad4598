"""Check core counts and reports against hand-calculated values for a small one-day dataset."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from rowgate.plans import customers, inspection, reports
from rowgate.plans.layers import split_sales
from tests.support import make_table_df, sale, tuples, version, write_table


@pytest.fixture(scope="module")
def day(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("day")
    sales = [
        sale(1, 1, "10.00", quantity=2),
        sale(2, 2, "10.01", payment_method="wallet"),
        sale(2, 9, None),
        sale(3, 1, "30.00", category=" ", status="cancelled"),
        sale(4, None, "-5.00"),
        sale(5, 2, "-0.01", category=None),
    ]
    updated_version = version(1, date(2025, 2, 1), state="WM")
    write_table(data_dir, "raw_sales", sales)
    write_table(
        data_dir,
        "customer_versions",
        [version(1), updated_version, updated_version, version(2)],
    )
    return str(data_dir)


def test_row_counts_per_stage(spark, day):
    assert dict(tuples(inspection.stage_counts(spark, day))) == {
        "sales": 6,
        "valid": 4,
        "quarantined": 2,
        "customer_versions": 4,
        "current_customers": 2,
        "enriched": 4,
    }


def test_null_profile_counts_nulls_and_blanks(spark, day):
    incomplete_df = inspection.null_profile(spark, day).filter(
        "null_rows + blank_rows > 0"
    )
    assert tuples(
        incomplete_df, "column_name", "row_count", "null_rows", "blank_rows"
    ) == [
        ("category", 6, 1, 1),
        ("customer_id", 6, 1, 0),
        ("total_amount", 6, 1, 0),
    ]


def test_reports_join_fanout_from_duplicate_keys(spark, day):
    assert tuples(customers.duplicate_customer_keys(spark, day)) == [(1, 3, 2)]
    assert tuples(inspection.post_join_duplicates(spark, day)) == [
        (1, 1, 3),
        (2, 2, 2),
        (3, 1, 3),
    ]
    audit = tuples(
        inspection.join_row_audit(spark, day), "dimension", "rows_before", "rows_after"
    )
    assert audit == [("all_versions", 4, 8), ("current", 4, 4)]


def test_revenue_includes_cancelled_sales_and_rounds_half_up(spark, day):
    assert reports.revenue_by_category(spark, day).collect() == [
        (" ", 1, 1, Decimal("30.00"), Decimal("30.00")),
        ("kitchen", 3, 4, Decimal("20.01"), Decimal("10.01")),
    ]
    by_state = [
        ("WM", 2, Decimal("40.00")),
        ("NV", 1, Decimal("10.01")),
        (None, 1, None),
    ]
    assert reports.revenue_by_state(spark, day).collect() == by_state
    by_payment = [("card", 3, Decimal("40.00")), ("wallet", 1, Decimal("10.01"))]
    assert reports.revenue_by_payment(spark, day).collect() == by_payment


def test_each_publication_check_detects_violations(spark):
    sales_df = make_table_df(spark, "raw_sales", [sale(1), sale(2), sale(3, None)])
    baseline = split_sales(
        sales_df, make_table_df(spark, "customer_versions", [version(1)])
    )

    def get_failed_checks(**overrides):
        checks_df = inspection.run_publication_checks(replace(baseline, **overrides))
        return dict(tuples(checks_df.filter("NOT passed"), "check_name", "violations"))

    assert get_failed_checks() == {}
    assert get_failed_checks(quarantine=baseline.quarantine.limit(0)) == {
        "rows_reconcile": 1
    }
    null_customer_df = baseline.trusted.withColumn("customer_id", lit(None))
    assert get_failed_checks(trusted=null_customer_df) == {"customer_not_null": 2}
    duplicate_failures = get_failed_checks(
        trusted=baseline.trusted.union(baseline.trusted.limit(1))
    )
    assert duplicate_failures == {
        "rows_reconcile": 1,
        "join_keeps_rows": 1,
        "sale_id_unique": 1,
    }
