"""DuckDB SQL for the file delivery reports."""

from rowgate.plans.sales_sql import (
    IS_VALID,
    SALE_COLUMNS_SQL,
    conflict_aggregates,
    grade,
    percent,
)

_FOLDER = "regexp_replace(source_file, '/?[^/]*$', '')"

TRIGGER_EVENTS = """(
    SELECT DISTINCT event_id, event_time,
           detail.object.key AS object_key, detail.object.size AS object_size
    FROM storage_events
    WHERE event_source = 'storage' AND detail_type = 'Object Created'
      AND detail.bucket.name = 'lake-main' AND starts_with(detail.object.key, 'raw/sales/'))"""

SALE_ID_GAPS = """
    SELECT sale_id + 1 AS first_missing, next_id - 1 AS last_missing
    FROM (SELECT sale_id, lead(sale_id) OVER (ORDER BY sale_id) AS next_id
          FROM (SELECT DISTINCT sale_id FROM raw_sales WHERE sale_id IS NOT NULL))
    WHERE next_id - 1 > sale_id"""

RESENT_FILES = f"""
    SELECT source_file,
           first(source_file) OVER (PARTITION BY content ORDER BY arrived_at, source_file)
               AS original_file,
           row_count
    FROM (SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS row_count,
                 list_sort(list(row({SALE_COLUMNS_SQL}))) AS content
          FROM raw_sales GROUP BY 1)
    QUALIFY source_file <> original_file"""

RESTATED_SALES = f"""
    SELECT sale_id, {conflict_aggregates(SALE_COLUMNS_SQL.removeprefix("sale_id, "))}
    FROM raw_sales WHERE sale_id IS NOT NULL GROUP BY 1 HAVING version_count > 1"""

GRADED_FILES = f"""(
    SELECT source_file, min(arrived_at) AS arrived_at, sum(n)::BIGINT AS input_rows,
           sum(kept)::BIGINT AS trusted_rows, sum(n - kept)::BIGINT AS quarantined_rows,
           count(*) FILTER (kept > 1) AS repeated_sale_ids,
           {percent("sum(n - kept)", "sum(n)")} AS rejection_rate,
           {grade("rejection_rate", "repeated_sale_ids > 0")} AS status
    FROM (SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n,
                 count(*) FILTER ({IS_VALID}) AS kept
          FROM raw_sales GROUP BY source_file, sale_id)
    GROUP BY 1)"""

_FOLDER_REJECTION_RATE = percent("sum(quarantined_rows)", "sum(input_rows)")

STORE_SCORECARD = f"""
    SELECT {_FOLDER} AS folder, count(*) AS file_count,
           count(*) FILTER (f.status = 'WARNING') AS warning_files,
           count(*) FILTER (blocked) AS blocked_files, sum(input_rows)::BIGINT AS input_rows,
           sum(quarantined_rows)::BIGINT AS quarantined_rows,
           coalesce(sum(trusted_rows) FILTER (blocked), 0)::BIGINT AS held_back_rows,
           {_FOLDER_REJECTION_RATE} AS rejection_rate, {grade(_FOLDER_REJECTION_RATE)} AS status
    FROM (SELECT *, status IN ('CRITICAL', 'FAILED') AS blocked FROM {GRADED_FILES}) f
    GROUP BY 1"""

ARRIVAL_LATENESS = f"""
    WITH sales AS (
        SELECT {_FOLDER} AS folder, arrived_at,
               arrived_at::DATE - sale_date AS days_late,
               arrived_at::DATE - lag(arrived_at::DATE) OVER (
                   PARTITION BY folder ORDER BY arrived_at) AS pause
        FROM raw_sales)
    SELECT folder, count(*) AS row_count, count(*) FILTER (days_late IS NULL) AS undated_rows,
           count(*) FILTER (days_late < 0) AS future_rows,
           count(*) FILTER (days_late > 3) AS late_rows,
           (list(days_late ORDER BY days_late) FILTER (days_late >= 0))
               [(95 * count(*) FILTER (days_late >= 0) + 99) // 100]::INTEGER AS p95_lag_days,
           max(arrived_at) AS last_arrived_at, nullif(max(pause), 0)::INTEGER AS longest_gap_days
    FROM sales GROUP BY 1"""

FILE_EVENT_RECONCILIATION = f"""
    SELECT object_key, count(event_time) AS trigger_count, min(event_time) AS first_event_time,
           count(*) FILTER (event_time IS NULL) AS loaded_rows,
           CASE WHEN loaded_rows = 0 THEN 'not_loaded' WHEN trigger_count = 0 THEN 'not_announced'
                WHEN trigger_count > 1 THEN 'rewritten' ELSE 'ok' END AS finding
    FROM (SELECT object_key, event_time FROM {TRIGGER_EVENTS}
          UNION ALL SELECT source_file, NULL FROM raw_sales)
    GROUP BY 1"""
