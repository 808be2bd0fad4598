"""Tests for diagnostic reports, using inputs small enough to verify by hand."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

from rowgate.plans.alerts import get_alarm_transitions, find_long_pauses
from rowgate.plans.corrections import compute_restated_revenue
from rowgate.plans.customers import find_tied_versions
from rowgate.plans.deliveries import build_folder_scorecard, restated_sales
from rowgate.schemas import SALE_SCHEMA
from rowgate.sources.csv import CsvFiles
from tests.support import (
    HEADER,
    make_correction,
    make_table_df,
    sale,
    sale_line,
    tuples,
    version,
    write_table,
)


def timestamp_at_hour(hour):
    return datetime(2025, 1, 1) + timedelta(hours=hour)


def make_run_logs_df(spark, rejected_by_hour, job_name="shop"):
    """Build synthetic run logs for a job that reads 100 rows per run."""
    rows = []
    for hour, rejected in rejected_by_hour.items():
        counts = {
            "input_rows": 100,
            "trusted_rows": 100 - rejected,
            "quarantined_rows": rejected,
        }
        body = json.dumps(
            {"executed_at": timestamp_at_hour(hour).isoformat(), **counts}
        )
        rows.append({"log_key": f"{hour}.json", "job_name": job_name, "body": body})
    return make_table_df(spark, "run_logs", rows)


def test_alarm_ignores_isolated_breaches_and_notifies_once(spark):
    rejected = [9, 0, 0, 0, 0, 9, 9, 5, 9, 9, 0, 0, 0]
    transitions = get_alarm_transitions(
        make_run_logs_df(spark, dict(enumerate(rejected)))
    )
    assert tuples(transitions, "executed_at", "alarm", "change") == [
        (timestamp_at_hour(8), "rejection_rate", "raised"),
        (timestamp_at_hour(11), "rejection_rate", "cleared"),
    ]


def test_pause_threshold_is_relative_to_typical_run_interval(spark):
    at_threshold, over_threshold = (
        dict.fromkeys([0, 1, 2, 3, 4, resume_hour], 0) for resume_hour in (9, 10)
    )
    assert find_long_pauses(make_run_logs_df(spark, at_threshold)).isEmpty()
    assert tuples(find_long_pauses(make_run_logs_df(spark, over_threshold))) == [
        ("shop", timestamp_at_hour(4), timestamp_at_hour(10), 21600, 3600)
    ]


def test_stopped_job_is_reported(spark):
    logs = make_run_logs_df(spark, dict.fromkeys(range(5), 0)).union(
        make_run_logs_df(spark, {10: 0}, "other")
    )
    assert tuples(find_long_pauses(logs)) == [
        ("shop", timestamp_at_hour(4), None, 21600, 3600)
    ]


def test_malformed_line_reports_first_parse_error(spark):
    # Synthetic input with deliberately malformed lines.
    files = {
        "a": [
            HEADER,
            sale_line(1),
            '"open',
            "1,2",
            sale_line("x", 1, "y"),
            sale_line("z"),
        ],
        "b": ["other", sale_line(1)],
    }
    lines = [
        {"source_file": name, "line_no": line_no, "line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    assert tuples(
        CsvFiles.from_lines(make_table_df(spark, "sales_csv", lines)).faults(
            SALE_SCHEMA
        )
    ) == [
        ("a", "field_count", None, 1, 4),
        ("a", "quoting", None, 1, 3),
        ("a", "value", "sale_id", 2, 5),
        ("b", "header", None, 1, 2),
    ]


def test_restatements_include_changes_to_null_but_not_exact_duplicates(spark, tmp_path):
    sales = [sale(1), sale(1), sale(2), sale(2), sale(2, None, status="refunded")]
    write_table(tmp_path, "raw_sales", [*sales, sale(None), sale(None, 2)])
    assert tuples(restated_sales(spark, str(tmp_path))) == [
        (2, 3, 2, "customer_id,status")
    ]


def test_tied_versions_are_reported_only_for_latest_date(spark):
    tied = [
        version(key, city=city) for key in (1, 2) for city in ("Norvale", "Westmoor")
    ]
    versions = make_table_df(
        spark, "customer_versions", [*tied, version(2, date(2025, 6, 1))]
    )
    assert tuples(find_tied_versions(versions)) == [(1, date(2025, 1, 1), 2, 2, "city")]


def test_correction_can_move_revenue_to_another_month(spark):
    sales = make_table_df(
        spark, "raw_sales", [sale(1), sale(1), sale(2), sale(3, None)]
    )
    corrections = [
        make_correction(1, 1, total="4", sale_date=date(2025, 4, 1)),
        make_correction(2, 3, total="1"),
    ]
    assert tuples(
        compute_restated_revenue(
            sales, make_table_df(spark, "sale_corrections", corrections)
        )
    ) == [
        ("2025-03", 3, 2, Decimal(30), Decimal(11), Decimal(-19)),
        ("2025-04", 0, 1, Decimal(0), Decimal(4), Decimal(4)),
    ]


def test_valid_sales_in_blocked_file_count_as_held(spark):
    duplicate_rows = [sale(1, source_file="north/a.csv")] * 2
    passing_file_rows = [
        sale(i, i or None, source_file="north/b.csv") for i in range(8)
    ]
    scorecard = build_folder_scorecard(
        make_table_df(spark, "raw_sales", duplicate_rows + passing_file_rows)
    )
    assert tuples(scorecard) == [("north", 2, 1, 1, 10, 1, 2, 10.0, "WARNING")]
