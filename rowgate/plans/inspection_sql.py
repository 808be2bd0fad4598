"""DuckDB SQL for the pipeline's row counts, quality checks and statuses."""

from rowgate.plans.sales_sql import (
    CLASSIFIED,
    CUSTOMER_COLUMNS_SQL,
    QUARANTINED_SALES,
    SALE_COLUMNS_SQL,
    TRUSTED,
    VALID,
    current,
    grade,
    percent,
)

_REJECTION_RATE = percent("count(quarantine_reason)", "count(*)")
_GRADED_COUNTS = f"""
    count(*) AS input_rows, count(*) FILTER (quarantine_reason IS NULL) AS trusted_rows,
    count(quarantine_reason) AS quarantined_rows,
    count(*) FILTER (quarantine_reason = 'customer_id_null') AS null_customer_rows,
    count(*) FILTER (quarantine_reason = 'total_amount_negative') AS negative_total_rows,
    {_REJECTION_RATE} AS rejection_rate, {grade(_REJECTION_RATE)} AS status"""

RUN_METRICS = f"SELECT {_GRADED_COUNTS} FROM {CLASSIFIED}"

DAILY_REJECTION_GATE = f"""
    SELECT * EXCLUDE (quarantined_rows), status = 'CRITICAL' AS blocked
    FROM (SELECT sale_date, {_GRADED_COUNTS} FROM {CLASSIFIED} GROUP BY 1)"""

RANKED_REASONS = f"""
    SELECT quarantine_reason, count(*) AS rejected_rows,
           (row_number() OVER (ORDER BY count(*) DESC, quarantine_reason))::INTEGER AS reason_rank
    FROM ({QUARANTINED_SALES}) GROUP BY 1 ORDER BY reason_rank"""

STAGE_COUNTS = f"""
    SELECT 'sales' AS stage, count(*) AS row_count FROM raw_sales
    UNION ALL SELECT 'valid', count(*) FROM {VALID}
    UNION ALL SELECT 'quarantined', count(*) FROM ({QUARANTINED_SALES})
    UNION ALL SELECT 'customer_versions', count(*) FROM customer_versions
    UNION ALL SELECT 'current_customers', count(*) FROM {current()}
    UNION ALL SELECT 'enriched', count(*) FROM {TRUSTED}"""

LAYER_CHECKS = f"""
    WITH kept AS {TRUSTED}
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'rows_reconcile' AS check_name,
               abs(count(*) - count(quarantine_reason) - (SELECT count(*) FROM kept)) AS violations
        FROM {CLASSIFIED}
        UNION ALL SELECT 'join_keeps_rows', abs(count(*) - (SELECT count(*) FROM kept)) FROM {VALID}
        UNION ALL SELECT 'customer_not_null', count(*) FROM kept WHERE customer_id IS NULL
        UNION ALL SELECT 'sale_id_unique', count(*)
                  FROM (SELECT 1 FROM kept GROUP BY sale_id HAVING count(*) > 1))"""

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_rows,
               count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS blank_rows,
               {percent(f"count(*) FILTER ({column} IS NULL)", "count(*)")} AS null_rate
        FROM {table}"""
    for table, columns in (
        ("raw_sales", SALE_COLUMNS_SQL),
        ("customer_versions", CUSTOMER_COLUMNS_SQL),
    )
    for column in columns.split(", ")
)

POST_JOIN_DUPLICATES = f"""
    SELECT sale_id, count(*) FILTER (is_current) AS rows_with_current,
           count(*) FILTER (NOT is_current) AS rows_with_all
    FROM (SELECT sale_id, true AS is_current FROM {TRUSTED}
          UNION ALL
          SELECT sale_id, false FROM {VALID} LEFT JOIN customer_versions USING (customer_id))
    GROUP BY 1 HAVING rows_with_all > 1"""

JOIN_ROW_AUDIT = " UNION ALL ".join(
    f"""SELECT *, rows_before = rows_after AS passed FROM (
            SELECT '{name}' AS dimension, (SELECT count(*) FROM {VALID}) AS rows_before,
                   count(*) AS rows_after, count(*) FILTER (c.customer_id IS NULL) AS unmatched_rows
            FROM {VALID} s LEFT JOIN {dimension} c ON c.customer_id = s.customer_id)"""
    for name, dimension in (
        ("current", current()),
        ("all_versions", "customer_versions"),
    )
)
