from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from rowgate.functions.grading import QualityThresholds
from rowgate.operators import rulebook
from rowgate.operators.health import rank_reasons, with_quality_status
from rowgate.operators.rules import (
    REASON_COLUMN,
    Rule,
    classify,
    filter_valid_rows,
    non_negative,
    one_of,
    split,
)
from rowgate.plans.sales import classify_sales, standard_rules
from rowgate.sources.tables import load
from tests.support import make_table_df, sale, tuples


def test_first_violated_rule_sets_rejection_reason(spark):
    rows = [sale(1, None, "-5"), sale(2, 1, "-0.01"), sale(3, 1, "0"), sale(4, 1, None)]
    assert tuples(
        classify_sales(make_table_df(spark, "raw_sales", rows)),
        "sale_id",
        REASON_COLUMN,
    ) == [
        (1, "customer_id_null"),
        (2, "total_amount_negative"),
        (3, None),
        (4, None),
    ]


def test_split_routes_each_row_to_exactly_one_output(spark, odd_dir):
    sales_df = load(spark, odd_dir, "raw_sales")
    valid_df, rejected_df = split(classify_sales(sales_df))
    assert tuples(valid_df.union(rejected_df.drop(REASON_COLUMN))) == tuples(sales_df)
    assert tuples(filter_valid_rows(sales_df, standard_rules())) == tuples(valid_df)


def test_all_rows_are_valid_without_rules(spark):
    assert tuples(classify(spark.range(2), [])) == [(0, None), (1, None)]


def test_rule_accepts_arbitrary_condition(spark):
    classified_df = classify(spark.range(3), [Rule("odd", col("id") % 2 == 1)])
    assert tuples(classified_df) == [(0, None), (1, "odd"), (2, None)]


def test_non_negative_allows_nan(spark):
    df = spark.range(1).select(lit(float("nan")).alias("x"))
    assert filter_valid_rows(df, [non_negative("x")]).count() == 1


def test_one_of_with_empty_list_allows_only_null(spark):
    df = spark.sql("SELECT * FROM VALUES ('a'), (NULL) AS t(x)")
    assert tuples(filter_valid_rows(df, [one_of("x", [])])) == [(None,)]


def test_classify_raises_on_existing_reason_column(spark):
    with pytest.raises(ValueError, match=REASON_COLUMN):
        classify(spark.range(1).withColumn(REASON_COLUMN.upper(), lit("mine")), [])


def test_thousands_of_rules_can_be_applied_and_scored(spark):
    num_rules, df = 2500, spark.range(3)
    base_rule = {
        "reason": "high",
        "column_name": "id",
        "kind": "max",
        "stage": "active",
    }
    rows = [
        base_rule | {"rule_id": n, "bound": Decimal(num_rules - n - 2)}
        for n in range(num_rules)
    ]
    rules = rulebook.load_rules(make_table_df(spark, "quality_rules", rows), df.schema)
    scores = tuples(
        rulebook.build_scorecard(df, rules), "violations", "sole_violations"
    )
    assert scores == [(0, 0)] * (num_rules - 3) + [(1, 0), (2, 0), (3, 1)]
    classified_df = rulebook.classify_by_active_rules(df, rules)
    assert tuples(classified_df) == [(n, num_rules - 1 - n, "high") for n in range(3)]


def test_tied_reasons_are_ranked_by_name(spark):
    classified_df = classify_sales(
        make_table_df(spark, "raw_sales", [sale(1, 1, "-1"), sale(2, None)])
    )
    assert rank_reasons(classified_df).collect() == [
        ("customer_id_null", 1, 1),
        ("total_amount_negative", 1, 2),
    ]


@pytest.mark.parametrize(
    ("rejected", "rows", "limits", "status"),
    [
        (0, 0, QualityThresholds(), "SUCCESS"),
        (5, 100, QualityThresholds(), "SUCCESS"),
        (6, 100, QualityThresholds(), "WARNING"),
        (1251, 25000, QualityThresholds(), "WARNING"),
        (30, 100, QualityThresholds(), "WARNING"),
        (31, 100, QualityThresholds(), "CRITICAL"),
        (7, 100, QualityThresholds(warning_rate=7), "SUCCESS"),
    ],
)
def test_status_escalates_only_when_rate_exceeds_threshold(
    spark, rejected, rows, limits, status
):
    counts_df = spark.sql(
        f"SELECT {rows} AS input_rows, {rejected} AS quarantined_rows"
    )
    assert with_quality_status(counts_df, limits).first().status == status


def test_warning_threshold_cannot_exceed_critical_threshold():
    with pytest.raises(ValueError):
        QualityThresholds(warning_rate=40)
