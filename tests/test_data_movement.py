"""Tests that jobs on stored layers avoid unnecessary shuffles and sorts."""

import sys
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif

from rowgate import session
from rowgate.operators import joins
from rowgate.plans.corrections import merge_corrections
from rowgate.plans.customers import reenrich
from rowgate.plans.layers import MONTH, TRUSTED, read_both_layers, split_sales
from rowgate.plans.loads import backfill, load_new_sales
from rowgate.plans.refresh import replace_layers
from rowgate.sources.lake import Draft
from tests.support import (
    make_correction,
    make_table_df,
    get_query_plan,
    publish,
    sale,
    tuples,
    version,
)

pytestmark = pytest.mark.usefixtures("no_broadcast")

ROWS = 600


@pytest.fixture
def sales(spark):
    rows = [sale(n, n, sale_date=date(2025, n % 3 + 1, 1)) for n in range(ROWS)]
    return make_table_df(spark, "raw_sales", rows)


@pytest.fixture
def versions(spark):
    return make_table_df(spark, "customer_versions", [version(n) for n in range(ROWS)])


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the join keys and left-side row count of every `spread_join` call."""
    calls, original_join = [], joins.spread_join

    def record_join(left, right, keys, *args, **kwargs):
        calls.append((list(keys), left.count()))
        return original_join(left, right, keys, *args, **kwargs)

    for name, module in list(sys.modules.items()):
        if name.startswith("rowgate.") and hasattr(module, "spread_join"):
            monkeypatch.setattr(module, "spread_join", record_join)
    return calls


@pytest.mark.parametrize(("max_words", "most_passing"), [(2**20, 400), (2, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(joins, "_MAX_WORDS", max_words)
    df = spark.range(-5000, 5000).select(nullif("id", lit(0)).alias("key"), "id")
    lookup_df = df.filter("id % 50 = 0")
    candidates, non_matches = map(
        tuples, joins.split_by_bloom_filter(df, lookup_df, ["key"])
    )
    assert {*tuples(lookup_df)} <= {*candidates} and len(candidates) <= most_passing
    assert tuples(candidates + non_matches) == tuples(df)


def test_bloom_filter_handles_empty_key_set_and_mismatched_key_types(spark):
    df = spark.range(100)
    assert [
        part.count() for part in joins.split_by_bloom_filter(df, df.limit(0), ["id"])
    ] == [0, 100]
    int_keys_df = df.select(col("id").cast("int"))
    assert [
        part.count() for part in joins.split_by_bloom_filter(df, int_keys_df, ["id"])
    ] == [100, 0]


def test_enriched_sales_are_not_reshuffled_on_write(
    lake, sales, versions, monkeypatch, capsys
):
    written, original_write = {}, Draft._write

    def record_write(draft, name, df, partition_by):
        written[name] = df
        return original_write(draft, name, df, partition_by)

    monkeypatch.setattr(Draft, "_write", record_write)
    layers = split_sales(sales, versions)
    replace_layers(lake, layers, MONTH)
    assert f"hashpartitioning({MONTH}" not in get_query_plan(written[TRUSTED], capsys)
    assert tuples(lake.read(TRUSTED)) == tuples(layers.tables(MONTH)[TRUSTED])


def test_reenrich_prunes_most_unchanged_sales_before_join(
    spark, lake, sales, versions, joined_rows
):
    replace_layers(lake, split_sales(sales, versions), MONTH)
    city_updates = [version(n, date(2025, 6, 1), city="Eastmoor") for n in range(10)]
    versions = versions.union(make_table_df(spark, "customer_versions", city_updates))
    joined_rows.clear()
    changed = reenrich(lake, versions)
    assert 10 <= max(row_count for _, row_count in joined_rows) < ROWS / 10
    assert tuples(changed, "sale_id", "customer_city") == [
        (n, "Eastmoor") for n in range(10)
    ]
    assert tuples(lake.read(TRUSTED)) == tuples(
        split_sales(sales, versions).tables(MONTH)[TRUSTED]
    )


def test_merge_load_and_backfill_prune_uncorrected_sales_before_join(
    spark, lake, sales, joined_rows
):
    late_sales = sales.withColumns(
        {"sale_id": col("sale_id") + ROWS, "source_file": lit("late.csv")}
    )
    corrected_ids = range(0, 2 * ROWS, 100)
    all_sales = sales.union(late_sales)
    corrections_df = make_table_df(
        spark,
        "sale_corrections",
        [make_correction(n, n, total="4.00") for n in corrected_ids],
    )
    replace_layers(lake, split_sales(sales), MONTH)
    merge_corrections(lake, corrections_df)
    empty_versions = make_table_df(spark, "customer_versions", [])
    load_run = load_new_sales(lake, all_sales, empty_versions, partition_by=MONTH)
    backfill_run = backfill(lake, all_sales, "2025-01", "2025-03")
    assert (load_run.log["superseded_rows"], backfill_run.log["superseded_rows"]) == (
        6,
        12,
    )
    assert (
        max(row_count for keys, row_count in joined_rows if keys == ["sale_id"])
        < ROWS / 10
    )
    assert tuples(read_both_layers(lake), "sale_id", "total_amount") == [
        (n, 4 if n in corrected_ids else 10) for n in range(2 * ROWS)
    ]


@pytest.mark.parametrize("partitions", [3, 40])
def test_partitioned_upsert_has_no_sort_in_write_plan(
    spark, lake, monkeypatch, partitions
):
    df = spark.range(ROWS).withColumn("month", (col("id") % partitions).cast("string"))
    probe_table = f"write_probe_{partitions}"
    plans = []
    original_parquet = DataFrameWriter.parquet
    df.limit(0).write.partitionBy("month").saveAsTable(probe_table)

    def explain_write():
        return spark.sql(
            f"EXPLAIN INSERT INTO {probe_table} SELECT id, string(id) FROM range(9)"
        ).first()

    def record_write_plan(writer, path):
        if lake.location("t") in path:
            plans.append(explain_write())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write_plan)
    publish(lake, df, "month")
    updates_df = df.filter("id < 50").withColumn("month", lit("new"))
    draft = lake.draft()
    draft.upsert({"t": updates_df}, updates_df.select("id"), "month")
    assert ["Sort" in row.plan for row in [*plans, explain_write()]] == [
        False,
        False,
        True,
    ]
    assert tuples(draft.read("t")) == tuples(updates_df.union(df.filter("id >= 50")))


def test_default_setting_survives_overlapping_contexts_and_respects_session_config(
    spark,
):
    key = "spark.rowgate.example"
    first, second = (session.default_setting(spark, key, "lent") for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "lent"
    assert spark.conf.get(key, None) is None
    with session.default_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
