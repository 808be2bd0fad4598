"""Tests that estimates and samples stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from rowgate.operators.rules import REASON_COLUMN
from rowgate.operators.sampling import stratified_sample
from rowgate.operators.sketches import estimate_rolling_distinct
from rowgate.plans import estimates
from rowgate.plans.inspection import sample_rows
from rowgate.plans.sales import Q4_START, arrived_before
from rowgate.plans.sales_sql import QUARANTINED_SALES
from rowgate.schemas import CUSTOMER_COLUMNS, SALE_COLUMNS
from rowgate.sources.tables import load
from tests.support import is_valid, read_rows, run_sql, settings, tuples


@pytest.fixture(scope="module", params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir):
    return read_rows(data_dir, "raw_sales")


@pytest.fixture(scope="module")
def rejected(data_dir):
    rows = run_sql(data_dir, QUARANTINED_SALES).to_pylist()
    return [row | {"arrival_month": f"{row['arrived_at']:%Y-%m}"} for row in rows]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def multiset(rows, *columns):
    return Counter(tuple(row[column] for column in columns) for row in rows)


def test_approx_distinct_counts_within_tolerance(spark, data_dir, sales):
    values = defaultdict(list)
    for row in sales:
        for column in ("sale_id", "customer_id", "product"):
            group_values = values[row["arrived_at"].isoformat()[:7], column]
            group_values += [] if row[column] is None else [row[column]]
    expected = [
        (*key, len(values[key]), approx_count(len(set(values[key]))))
        for key in sorted(values)
    ]
    assert tuples(estimates.approx_distinct_profile(spark, data_dir)) == expected


def test_approx_quantiles_within_rank_tolerance(spark, data_dir, sales):
    amounts_by_category = defaultdict(list)
    for row in sales:
        if is_valid(row) and row["total_amount"] is not None:
            amounts_by_category[row["category"]].append(row["total_amount"])
    result = tuples(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(result) == 5 * len(amounts_by_category)
    for category, values in amounts_by_category.items():
        values.sort()
        rows = [row[1:] for row in result if row[0] == category]
        assert rows == sorted(rows, key=lambda row: row[2])
        for percentile, count, amount in rows:
            min_rank = bisect.bisect_left(values, amount) + 1
            max_rank = bisect.bisect_right(values, amount)
            tolerance = count / 1000 + 1
            assert count == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def test_approx_hot_customers_within_tolerance(spark, data_dir, sales):
    counts = Counter(
        row["customer_id"] for row in sales if row["customer_id"] is not None
    )
    total = counts.total()
    reported = dict(estimates.approx_hot_customers(spark, data_dir).collect())
    assert {
        key for key, count in counts.items() if count > total * 0.005
    } <= reported.keys()
    for key, estimate in reported.items():
        assert (
            counts[key] >= total * 0.004
            and abs(estimate - counts[key]) <= total * 0.001
        )


def test_approx_hot_customers_handles_empty_partitions(spark, odd_dir):
    expected = tuples(estimates.approx_hot_customers(spark, odd_dir))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert tuples(estimates.approx_hot_customers(spark, odd_dir)) == expected


def test_rolling_buyers_with_and_without_late_sales(spark, lake, data_dir, sales):
    buyers_by_day = defaultdict(list)
    for row in sales:
        if is_valid(row) and row["sale_date"]:
            buyers_by_day[row["sale_date"]].append(row["customer_id"])
    expected = []
    for day in sorted(buyers_by_day):
        window_buyers = (
            ids
            for other_day, ids in buyers_by_day.items()
            if 0 <= (day - other_day).days < 30
        )
        expected.append(
            (
                day,
                len(buyers_by_day[day]),
                approx_count(len(set().union(*window_buyers))),
            )
        )
    assert tuples(estimates.approx_rolling_buyers(spark, data_dir)) == expected

    for batch_filter in (arrived_before(Q4_START), ~arrived_before(Q4_START)):
        estimates.update_daily_buyers(
            lake, load(spark, data_dir, "raw_sales").filter(batch_filter)
        )
    assert (
        tuples(
            estimate_rolling_distinct(
                lake.read(estimates.DAILY_BUYERS), "sale_date", 30
            )
        )
        == expected
    )


def test_sampled_rejection_rate(spark, data_dir, sales, rejected):
    ((sample_size, rejected_count, rate, status),) = estimates.sampled_rejection_rate(
        spark, data_dir
    ).collect()
    assert abs(sample_size - len(sales) / 10) <= 2 * math.sqrt(len(sales))
    assert rate == rejected_count * 100 / max(sample_size, 1)
    assert (
        abs(rate - len(rejected) * 100 / max(len(sales), 1)) * math.sqrt(sample_size)
        <= 250
    )
    assert status == ("CRITICAL" if rate > 30 else "WARNING" if rate > 5 else "SUCCESS")


def test_quarantine_sample_covers_every_stratum(spark, data_dir, rejected):
    strata = (REASON_COLUMN, "arrival_month")
    sample = estimates.quarantine_review_sample(spark, data_dir).collect()
    assert multiset(sample, *strata, *SALE_COLUMNS) <= multiset(
        rejected, *strata, *SALE_COLUMNS
    )
    assert multiset(sample, *strata, "stratum_rows", "sample_no") == Counter(
        (*stratum, row_count, i + 1)
        for stratum, row_count in multiset(rejected, *strata).items()
        for i in range(min(row_count, 20))
    )


def test_sampled_rows_match_source_rows(spark, data_dir, sales, rejected):
    sources = {
        "sales": (sales, 10, SALE_COLUMNS),
        "customers": (read_rows(data_dir, "customer_versions"), 10, CUSTOMER_COLUMNS),
        "quarantine": (rejected, 20, (*SALE_COLUMNS, REASON_COLUMN)),
    }
    result = sample_rows(spark, data_dir).collect()
    for name, (source, size, columns) in sources.items():
        sample = [row for row in result if row.sample_name == name]
        assert sorted(row.sample_no for row in sample) == [
            *range(1, min(size, len(source)) + 1)
        ]
        assert multiset(sample, *columns) <= multiset(source, *columns)
        non_null_columns = {
            key
            for row in sample
            for key, value in row.asDict().items()
            if value is not None
        }
        assert non_null_columns <= {"sample_name", "sample_no", *columns}


def test_stratified_sample_is_deterministic_and_unbiased_with_duplicates(spark):
    # In each of the 400 strata, 60 of the 100 rows are identical.
    df = spark.range(40_000).selectExpr(
        "id div 100 AS stratum", "least(id % 100, 40) AS value"
    )
    sample = tuples(stratified_sample(df, ["stratum"], 10))
    assert tuples(stratified_sample(df.repartition(7), ["stratum"], 10)) == sample
    value_counts = Counter(row[-1] for row in sample)
    assert value_counts.pop(40) == pytest.approx(2400, abs=120)
    assert len(value_counts) == 40 and all(
        abs(count - 40) < 25 for count in value_counts.values()
    )
