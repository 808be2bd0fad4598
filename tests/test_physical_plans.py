"""Properties of the physical plans that matter on large inputs."""

import re

import pytest

from rowgate.plans import (
    customers,
    deliveries,
    estimates,
    history,
    identity,
    reports,
    rule_tuning,
)
from rowgate.plans.corrections import quarantine_backlog
from rowgate.plans.csv_feeds import csv_schema_inference
from rowgate.plans.sales import trusted_sales
from rowgate.sources.tables import load
from tests.support import get_query_plan, settings


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = get_query_plan(reports.revenue_by_payment(spark, small_dir), capsys)
    assert (
        "struct<customer_id:bigint,total_amount:decimal(18,2),payment_method:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(customer_id\).*GreaterThanOrEqual\(total", plan
    )


def test_current_customers_uses_partial_aggregation_and_single_shuffle(
    spark, small_dir, capsys
):
    plan = get_query_plan(customers.current_customers(spark, small_dir), capsys)
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def test_customer_preview_uses_top_k(spark, small_dir, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        customers.customer_preview(spark, small_dir), capsys
    )


def test_window_group_limits_apply_before_shuffle(spark, small_dir, capsys):
    shared_emails_df = identity.find_shared_emails(
        load(spark, small_dir, "customer_versions")
    )
    for df in (shared_emails_df, estimates.quarantine_review_sample(spark, small_dir)):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(df, capsys))


@pytest.mark.parametrize(
    "query",
    [
        history.slow_runs,
        history.quality_regressions,
        history.duration_regressions,
        history.quality_incidents,
        history.last_good_run,
    ],
)
def test_each_log_is_parsed_once(spark, small_dir, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_query_plan(query(spark, small_dir), capsys).count("from_json(") == 1


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        trusted_sales,
        csv_schema_inference,
        quarantine_backlog,
        customers.enrich_as_of_sale_date,
        deliveries.arrival_lateness,
        deliveries.sale_id_gaps,
        history.quality_incidents,
        history.quality_regressions,
        reports.revenue_cube,
        rule_tuning.rule_change_impact,
    ],
)
def test_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(
    spark, small_dir, capsys, query
):
    plan = get_query_plan(query(spark, small_dir), capsys)
    assert not re.search("Python|Pandas|SinglePartition|Cartesian|Broadcast", plan)
