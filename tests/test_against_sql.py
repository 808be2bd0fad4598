"""Check that every query expressible in SQL matches DuckDB in rows, column names and types."""

import pytest

from rowgate.models import trends, trends_sql
from rowgate.plans import (
    alerts,
    alerts_sql,
    corrections,
    corrections_sql,
    csv_feeds,
    csv_feeds_sql,
    customers,
    customers_sql,
    deliveries,
    deliveries_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    identity,
    identity_sql,
    inspection,
    inspection_sql,
    loads,
    loads_sql,
    other_feeds,
    other_feeds_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
    rule_tuning,
    rule_tuning_sql,
    sales,
    sales_sql,
)
from rowgate.queries import get_builtin_queries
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
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    alerts.missed_runs: alerts_sql.MISSED_RUNS,
    alerts.quality_alerts: alerts_sql.QUALITY_ALERTS,
    corrections.correction_impact: corrections_sql.CORRECTION_IMPACT,
    corrections.corrections_upsert: corrections_sql.CORRECTIONS_UPSERT,
    corrections.quarantine_backlog: corrections_sql.QUARANTINE_BACKLOG,
    corrections.quarantine_reprocess: corrections_sql.QUARANTINE_REPROCESS,
    csv_feeds.csv_header_drift: csv_feeds_sql.CSV_HEADER_DRIFT,
    csv_feeds.csv_schema_inference: csv_feeds_sql.CSV_SCHEMA_INFERENCE,
    csv_feeds.malformed_line_causes: csv_feeds_sql.MALFORMED_LINE_CAUSES,
    customers.current_customers: customers_sql.CURRENT_CUSTOMERS,
    customers.customer_history_ranges: customers_sql.CUSTOMER_HISTORY_RANGES,
    customers.customer_preview: customers_sql.CUSTOMER_PREVIEW,
    customers.customer_upsert: customers_sql.CUSTOMER_UPSERT,
    customers.customer_version_ties: customers_sql.CUSTOMER_VERSION_TIES,
    customers.duplicate_customer_keys: customers_sql.DUPLICATE_CUSTOMER_KEYS,
    customers.enrich_as_of_sale_date: customers_sql.ENRICH_AS_OF_SALE_DATE,
    customers.late_customer_reenrich: customers_sql.LATE_CUSTOMER_REENRICH,
    customers.unknown_customers: customers_sql.UNKNOWN_CUSTOMERS,
    deliveries.arrival_lateness: deliveries_sql.ARRIVAL_LATENESS,
    deliveries.file_event_reconciliation: deliveries_sql.FILE_EVENT_RECONCILIATION,
    deliveries.resent_files: deliveries_sql.RESENT_FILES,
    deliveries.restated_sales: deliveries_sql.RESTATED_SALES,
    deliveries.sale_id_gaps: deliveries_sql.SALE_ID_GAPS,
    deliveries.store_scorecard: deliveries_sql.STORE_SCORECARD,
    estimates.approx_seen_sale_screen: estimates_sql.SEEN_SALE_SCREEN,
    history.duration_regressions: history_sql.DURATION_REGRESSIONS,
    history.last_good_run: history_sql.LAST_GOOD_RUN,
    history.quality_dashboard: history_sql.QUALITY_DASHBOARD,
    history.quality_incidents: history_sql.QUALITY_INCIDENTS,
    history.quality_regressions: history_sql.QUALITY_REGRESSIONS,
    history.reason_trend: history_sql.REASON_TREND,
    history.run_history_load: history_sql.RUN_HISTORY_LOAD,
    history.run_log_audit: history_sql.RUN_LOG_AUDIT,
    history.slow_runs: history_sql.SLOW_RUNS,
    identity.customer_identity_groups: identity_sql.CUSTOMER_IDENTITY_GROUPS,
    ingest.file_arrival_gated_runs: ingest_sql.FILE_ARRIVAL_GATED_RUNS,
    ingest.file_arrival_ingest: ingest_sql.FILE_ARRIVAL_INGEST,
    inspection.daily_rejection_gate: inspection_sql.DAILY_REJECTION_GATE,
    inspection.join_row_audit: inspection_sql.JOIN_ROW_AUDIT,
    inspection.layer_checks: inspection_sql.LAYER_CHECKS,
    inspection.null_profile: inspection_sql.NULL_PROFILE,
    inspection.post_join_duplicates: inspection_sql.POST_JOIN_DUPLICATES,
    inspection.ranked_reasons: inspection_sql.RANKED_REASONS,
    inspection.run_metrics: inspection_sql.RUN_METRICS,
    inspection.stage_counts: inspection_sql.STAGE_COUNTS,
    loads.backfill_months: loads_sql.BACKFILL_MONTHS,
    loads.incremental_load: loads_sql.INCREMENTAL_LOAD,
    loads.layer_lifecycle: loads_sql.LAYERS_AFTER_LIFECYCLE,
    merges.stream_correction_match: merges_sql.CORRECTION_MATCHES,
    merges.stream_customer_upsert: merges_sql.CUSTOMERS_WITH_VERSION_COUNTS,
    monitors.stream_daily_revenue: monitors_sql.DAILY_REVENUE,
    monitors.stream_rejection_windows: monitors_sql.REJECTION_WINDOWS,
    other_feeds.latest_event_per_user: other_feeds_sql.LATEST_EVENT_PER_USER,
    other_feeds.order_table_checks: other_feeds_sql.ORDER_TABLE_CHECKS,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.monthly_value_drift: profiles_sql.MONTHLY_VALUE_DRIFT,
    profiles.price_outliers: profiles_sql.PRICE_OUTLIERS,
    profiles.spelling_variants: profiles_sql.SPELLING_VARIANTS,
    profiles.total_mismatches: profiles_sql.TOTAL_MISMATCHES,
    refresh.audited_publish_run: refresh_sql.AUDITED_PUBLISH_RUN,
    refresh.catalog_follows_publish: refresh_sql.SERVED_AFTER_EACH_REFRESH,
    refresh.catalog_layers: refresh_sql.CATALOG_LAYERS,
    refresh.duplicate_sale_quarantine: refresh_sql.DUPLICATE_SALE_QUARANTINE,
    refresh.trusted_by_month: refresh_sql.TRUSTED_BY_MONTH,
    reports.revenue_by_category: reports_sql.REVENUE_BY_CATEGORY,
    reports.revenue_by_payment: reports_sql.REVENUE_BY_PAYMENT,
    reports.revenue_by_state: reports_sql.REVENUE_BY_STATE,
    reports.revenue_cube: reports_sql.REVENUE_CUBE,
    rule_tuning.configured_rule_split: rule_tuning_sql.CONFIGURED_RULE_SPLIT,
    rule_tuning.rule_change_impact: rule_tuning_sql.RULE_CHANGE_IMPACT,
    rule_tuning.rule_scorecard: rule_tuning_sql.RULE_SCORECARD,
    rule_tuning.suggested_rules: rule_tuning_sql.SUGGESTED_RULES,
    sales.quarantined_sales: sales_sql.QUARANTINED_SALES,
    sales.trusted_sales: sales_sql.TRUSTED_SALES,
    trends.run_duration_model: trends_sql.RUN_DURATION_MODEL,
    uploads.arrival_trigger_stream: uploads_sql.RUN_REQUESTS,
    uploads.stream_upload_bursts: uploads_sql.UPLOAD_BURSTS,
}

# These queries have multiple valid results, so their output can differ between runs.
NONDETERMINISTIC_QUERIES = (inspection.sample_rows, merges.stream_sale_dedup)
QUERIES_WITHOUT_SQL = [
    q
    for q in get_builtin_queries().values()
    if q not in (*REFERENCE_SQL, *NONDETERMINISTIC_QUERIES)
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_without_broadcast(spark, odd_dir, query):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL[query]))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_results_match_with_and_without_broadcast(spark, request, odd_dir, query):
    expected = query(spark, odd_dir).toArrow()
    request.getfixturevalue("no_broadcast")
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (reports.revenue_by_category, "revenue"),
        (reports.revenue_by_payment, "revenue"),
        (reports.revenue_by_state, "revenue"),
        (inspection.ranked_reasons, "quarantine_reason"),
        (customers.customer_preview, "customer_id"),
    ],
)
def test_sort_order_matches_reference_sql(spark, odd_dir, query, column):
    expected = run_sql(odd_dir, REFERENCE_SQL[query])[column].to_pylist()
    assert [row[column] for row in query(spark, odd_dir).collect()] == expected
