"""Apply, evaluate and suggest data quality rules for the rule table."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    sort_array,
    when,
)

from rowgate.operators.ordered import exact_quantiles
from rowgate.operators.rulebook import (
    ACTIVE,
    PROPOSED,
    ConfiguredRule,
    classify_by_active_rules,
    filter_rules_by_stage,
    load_rules,
    build_scorecard,
)
from rowgate.operators.rules import first_violation_reason, split
from rowgate.operators.stacking import union_by_name
from rowgate.plans.layers import Layers
from rowgate.plans.profiles import LABEL_COLUMNS
from rowgate.plans.refresh import replace_layers
from rowgate.plans.sales import Q4_START, arrived_before, filter_valid_sales
from rowgate.session import run_concurrently
from rowgate.sources.lake import Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load

NUMERIC_COLUMNS = ("quantity", "unit_price", "total_amount")

# Fraction excluded from each tail of a suggested range, and minimum frequency of an allowed value.
TAIL_SHARE = Fraction(1, 1000)
COMMON_SHARE = Fraction(1, 100)


def suggest_ranges(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Learn a range per column from the training rows, and count the test values outside it."""
    histogram = _build_histogram(df, columns, is_train)
    quantiles = {"low_bound": TAIL_SHARE, "high_bound": 1 - TAIL_SHARE}
    train_histogram = histogram.filter(col("train_rows") > 0)
    bounds = exact_quantiles(
        train_histogram, ["column_name"], "value", "train_rows", quantiles
    )
    is_out_of_range = ~col("value").between(col("low_bound"), col("high_bound"))
    # Safe to broadcast: the bounds have one row per column.
    return (
        histogram.join(broadcast(bounds), "column_name")
        .groupBy("column_name", *quantiles)
        .agg(*_test_counts(is_out_of_range))
    )


def suggest_values(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Learn each column's frequent values from the training rows, and count other test values."""
    histogram = _build_histogram(df, columns, is_train)
    totals = histogram.groupBy("column_name").agg(F.sum("train_rows").alias("total"))
    total = col("total")
    is_common = (
        col("train_rows") * COMMON_SHARE.denominator >= total * COMMON_SHARE.numerator
    )
    # The broadcast totals have one row per column, and COMMON_SHARE caps the collected list size.
    allowed_values = array_join(
        sort_array(collect_list(when(is_common, col("value")))), ","
    )
    return (
        histogram.join(broadcast(totals.filter(total > 0)), "column_name")
        .groupBy("column_name")
        .agg(allowed_values.alias("allowed_values"), *_test_counts(~is_common))
    )


def _build_histogram(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    return materialize(
        df.select(is_train.alias("train"), *columns)
        .unpivot("train", list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(
            count_if("train").alias("train_rows"),
            count_if(~col("train")).alias("test_rows"),
        )
    )


def _test_counts(is_violation: Column) -> list[Column]:
    return [
        F.sum("test_rows").alias("test_values"),
        F.sum(when(is_violation, col("test_rows")).otherwise(0)).alias("violations"),
    ]


def _load_sales_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[ConfiguredRule]]:
    sales = load(spark, data_dir, "raw_sales")
    return sales, load_rules(load(spark, data_dir, "quality_rules"), sales.schema)


def configured_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate both layers using the active configured rules instead of the standard rules.

    Returns every stored sale with the ``rule_id`` and reason of the first rule it violates.
    Both are null for a trusted sale.
    """
    sales, rules = _load_sales_and_rules(spark, data_dir)
    valid, rejected = split(classify_by_active_rules(sales, rules))
    run = replace_layers(
        Lake.temporary(spark), Layers(sales, valid.drop("rule_id"), rejected)
    )
    return run.stored.rows().drop("source_file", "arrived_at")


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each configured rule against all sales to measure its effectiveness.

    Returns one row per rule, regardless of stage. ``sole_violations`` counts the rows that no other
    active rule would catch.
    """
    return build_scorecard(*_load_sales_and_rules(spark, data_dir))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the impact of activating the proposed rules.

    Returns the sale count and amount for each pair of ``reason_now`` and ``reason_after``.
    A null reason means the sale is trusted.
    """
    sales, rules = _load_sales_and_rules(spark, data_dir)
    return sales.groupBy(
        first_violation_reason(filter_rules_by_stage(rules, ACTIVE)).alias(
            "reason_now"
        ),
        first_violation_reason(filter_rules_by_stage(rules, ACTIVE, PROPOSED)).alias(
            "reason_after"
        ),
    ).agg(count("*").alias("row_count"), F.sum("total_amount").alias("amount"))


def suggested_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules from valid sales that arrived before October, and test them on later sales.

    Numeric columns get a range that excludes 0.1% at each tail. Categorical columns allow values
    with a frequency of at least 1%. ``violations`` counts the test values the rules would reject.
    """
    sales = filter_valid_sales(load(spark, data_dir, "raw_sales"))
    is_train = arrived_before(Q4_START)
    suggestions = run_concurrently(
        spark,
        lambda: suggest_ranges(sales, NUMERIC_COLUMNS, is_train),
        lambda: suggest_values(sales, LABEL_COLUMNS, is_train),
    )
    return union_by_name(*suggestions).select(
        "column_name",
        "low_bound",
        "high_bound",
        "allowed_values",
        "test_values",
        "violations",
    )
