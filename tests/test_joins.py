"""Broadcast and salted joins must return the same rows and distribute skewed keys."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    spark_partition_id,
    struct,
    timestamp_add,
    timestamp_diff,
    when,
)

from rowgate.operators.dimensions import enrich, latest_per_key
from rowgate.operators.duplicates import split_duplicates
from rowgate.operators.joins import (
    as_of_join,
    interval_join,
    prune_lookup_table,
    spread_join,
)
from rowgate.plans.sales import get_current_versions, enrich_sales
from rowgate.sources.tables import load
from tests.support import make_table_df, get_query_plan, sale, settings, tuples, version

ROWS = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 7, a third null, the rest distinct."""
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, ROWS, 1, 32).select("id", join_key.alias("key"))


@pytest.fixture
def labels(spark):
    keys_df = spark.range(0, ROWS, 7).select(
        nullif("id", lit(0)).cast("int").alias("key")
    )
    return keys_df.withColumn("label", concat_ws("-", lit("label"), "key"))


def max_partition_fraction(spark, df):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, labels, how, null_safe):
    join_condition = (
        facts.key.eqNullSafe(labels.key) if null_safe else facts.key == labels.key
    )
    expected_df = facts.join(labels, join_condition, how).drop(labels.key)
    assert tuples(spread_join(facts, labels, ["key"], how, null_safe)) == tuples(
        expected_df
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_supports_struct_key_with_non_nullable_field(facts, labels):
    struct_key = struct(lit(1).alias("required"), "key")
    left_df = facts.withColumn("key", struct_key)
    right_df = labels.withColumn("key", struct_key)
    joined_df = spread_join(left_df, right_df, ["key"], "inner")
    assert tuples(joined_df, "id", "label") == tuples(
        left_df.join(right_df, "key"), "id", "label"
    )


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_distributes_identical_rows_of_skewed_key(spark, facts, labels):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = spread_join(facts.drop("id"), labels, ["key"], "left")
        assert max_partition_fraction(spark, joined_df) < 0.15


@pytest.mark.usefixtures("no_broadcast")
def test_chained_join_is_salted_without_evaluating_upstream_joins(spark, facts, labels):
    spread_join(
        facts.filter("assert_true(id < 0) IS NULL"),
        labels,
        ["key"],
        "left",
        False,
        facts,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        upstream_df = spread_join(facts, spark.range(ROWS), ["id"], "inner")
        joined_df = spread_join(upstream_df, labels, ["key"], "left", skewed_like=facts)
        assert max_partition_fraction(spark, joined_df) < 0.15
    assert tuples(joined_df.drop("key")) == tuples(
        facts.join(labels, "key", "left").drop("key")
    )


def test_broadcasts_only_within_threshold(spark, facts, labels, capsys):
    assert "Broadcast" in get_query_plan(
        spread_join(facts, labels, ["key"], "left"), capsys
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_query_plan(
            spread_join(facts, labels, ["key"], "left"), capsys
        )


def test_prunes_large_lookup_table_only_when_keys_are_broadcastable(
    spark, facts, labels
):
    keys_df = spark.range(6, 15).select(col("id").alias("key"))
    assert prune_lookup_table(labels, keys_df, ["key"]) is labels
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert tuples(
            prune_lookup_table(labels, keys_df.union(keys_df), ["key"]), "key"
        ) == [(7,), (14,)]
        assert prune_lookup_table(labels, facts, ["key"]) is labels


def test_pruning_customer_table_preserves_small_batch_enrichment(
    spark, medium_dir, capsys
):
    sales_df = make_table_df(
        spark, "raw_sales", [sale(1, key) for key in (None, 1, 1, 1012, -5)]
    )
    versions_df = load(spark, medium_dir, "customer_versions")
    expected = tuples(enrich_sales(sales_df, versions_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        enriched_df = enrich_sales(sales_df, versions_df)
        assert (
            "LeftSemi" in get_query_plan(enriched_df, capsys)
            and tuples(enriched_df) == expected
        )


def test_as_of_join_distributes_skewed_key_and_matches_effective_version(spark, facts):
    events_df = facts.withColumn("at", nullif(col("id") % 100, lit(99)))
    versions_df = spark.range(10, 100, 10).select(
        lit(7).alias("key"), col("id").alias("since")
    )
    expected_since = when(
        (col("key") == 7) & (col("at") >= 10), col("at") - col("at") % 10
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = as_of_join(events_df, versions_df, ["key"], "at", "since")
        assert tuples(joined_df) == tuples(
            events_df.withColumn("since", expected_since)
        )
        assert (
            max_partition_fraction(spark, joined_df.filter("since IS DISTINCT FROM -1"))
            < 0.15
        )


@pytest.mark.usefixtures("no_broadcast")
def test_interval_join_bounds_are_inclusive(spark):
    def timestamp_at(hour):
        return timestamp_add("HOUR", hour, lit("1969-12-30").cast("timestamp_ntz"))

    left_df = spark.range(0, 3000, 1, 8).select(
        lit(1).alias("k"), timestamp_at(col("id")).alias("a")
    )
    right_df = spark.range(-9, 3009).select(
        lit(1).alias("k"), timestamp_at(col("id")).alias("b")
    )
    joined_df = interval_join(left_df, right_df, ["k"], "a", "b", timedelta(hours=5))
    delay_counts_df = joined_df.groupBy(timestamp_diff("HOUR", "a", "b")).count()
    assert tuples(delay_counts_df) == [(hours, 3000) for hours in range(6)]


@pytest.mark.usefixtures("no_broadcast")
def test_split_duplicates_keeps_exactly_one_of_identical_rows(facts):
    deduplicated_df, duplicates_df = split_duplicates(
        facts.drop("id"), ["key"], ["key"]
    )
    assert tuples(deduplicated_df) == tuples(facts.select("key").distinct())
    assert tuples(deduplicated_df.union(duplicates_df)) == tuples(facts, "key")


def test_get_current_versions_is_order_independent_and_idempotent(spark, odd_dir):
    versions_df = load(spark, odd_dir, "customer_versions")
    current_df = get_current_versions(versions_df)
    assert tuples(
        get_current_versions(versions_df.union(versions_df).repartition(5))
    ) == tuples(current_df)
    assert tuples(get_current_versions(current_df)) == tuples(current_df)


def test_latest_per_key_preserves_non_orderable_columns(spark):
    df = spark.sql("VALUES (1, NULL, map(1, 1)), (1, 2, map(2, 2)), (2, NULL, map())")
    latest_df = latest_per_key(df, ["col1"], ["col2"]).orderBy("col1")
    assert latest_df.collect() == [(1, 2, {2: 2}), (2, None, {})]


def test_enrich_sales_uses_latest_version_even_if_newer_than_sale(spark):
    sales_df = make_table_df(spark, "raw_sales", [sale(1, 1), sale(2, 99)])
    versions = [
        version(1),
        version(1, date(2025, 12, 1), city="Eastmoor"),
        version(1, None),
    ]
    enriched_df = enrich_sales(
        sales_df, make_table_df(spark, "customer_versions", versions)
    )
    assert enriched_df.columns[: len(sales_df.columns)] == sales_df.columns
    assert tuples(enriched_df, "sale_id", "customer_city") == [
        (1, "Eastmoor"),
        (2, None),
    ]


def test_enrich_raises_on_column_name_collision(facts, labels):
    with pytest.raises(ValueError, match="id"):
        enrich(facts, labels, ["key"], {"label": "id"})
