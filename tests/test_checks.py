import pytest
from pyspark.sql.functions import lit, nullif

from rowgate.operators.checks import (
    QualityError,
    combine_checks,
    check_row_count,
    check_rules,
    check_unique,
    enforce_checks,
    reconcile_rows,
)
from rowgate.operators.dimensions import enrich
from rowgate.operators.health import audit_split
from rowgate.operators.rules import not_null
from rowgate.plans.layers import split_sales
from tests.support import make_table_df, sale, tuples, version


@pytest.fixture
def layers(spark):
    rows = [sale(1), sale(2, 2), sale(3, 2), sale(3, None)]
    return split_sales(make_table_df(spark, "raw_sales", rows))


def run_audit(layers, trusted_df):
    row = audit_split(
        layers.source,
        trusted_df,
        layers.quarantine,
        before_join=layers.trusted,
        required=["customer_id"],
        unique=["sale_id"],
    ).first()
    return row.status, {name: count for name, count in row.violations.items() if count}


def test_audit_allows_same_id_in_trusted_and_quarantine(layers):
    assert run_audit(layers, layers.trusted) == ("WARNING", {})


def test_audit_fails_on_missing_row(layers):
    result = run_audit(layers, layers.trusted.filter("sale_id > 1"))
    assert result == ("FAILED", {"unaccounted_rows": 1, "join_added_rows": -1})


def test_audit_fails_on_join_fanout(spark, layers):
    versions_df = make_table_df(spark, "customer_versions", [version(1)] * 3)
    fanout_df = enrich(
        layers.trusted, versions_df, ["customer_id"], {"name": "customer_name"}
    )
    expected = {"unaccounted_rows": -2, "join_added_rows": 2, "repeated_keys": 1}
    assert run_audit(layers, fanout_df) == ("FAILED", expected)


def test_audit_fails_on_null_customer_id_in_trusted(layers):
    null_customer_df = layers.trusted.withColumn(
        "customer_id", nullif("customer_id", lit(2))
    )
    assert run_audit(layers, null_customer_df) == ("FAILED", {"null_customer_id": 2})


@pytest.mark.parametrize(
    ("ids", "violations"), [([1, 1, 1], 1), ([None, None], 1), ([None, 1], 0)]
)
def test_check_unique_counts_duplicate_keys_and_treats_nulls_as_equal(
    spark, ids, violations
):
    sales_df = make_table_df(spark, "raw_sales", [sale(sale_id) for sale_id in ids])
    assert (
        check_unique("unique", sales_df, ["sale_id"]).first().violations == violations
    )


def test_enforce_checks_reports_all_failures(layers):
    passing_check_df = check_row_count(
        "counts", layers.source, layers.trusted, layers.quarantine
    )
    enforce_checks(passing_check_df)
    checks_df = combine_checks(
        passing_check_df,
        check_rules(layers.source, not_null("customer_id")),
        check_unique("unique", layers.source, ["sale_id"]),
    )
    with pytest.raises(
        QualityError, match=r"checks: customer_id_null \(1\), unique \(1\)"
    ):
        enforce_checks(checks_df)


def test_row_reconciliation_detects_mismatches_when_row_counts_match(spark):
    source_df = spark.sql("SELECT * FROM VALUES (1), (2), (NULL) AS t(x)")
    output_df = spark.sql("SELECT * FROM VALUES (1), (NULL), (NULL) AS t(x)")
    expected = [(None, 1, 2, "multiplied"), (2, 1, 0, "lost")]
    assert check_row_count("counts", source_df, output_df).first().passed
    assert tuples(reconcile_rows(source_df, output_df, ["x"])) == expected
    assert (
        tuples(
            reconcile_rows(source_df, output_df.groupBy("x").count(), ["x"], "count")
        )
        == expected
    )
