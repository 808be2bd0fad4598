"""DuckDB SQL equivalents of the correction jobs."""

from rowgate.plans.sales_sql import (
    IS_VALID,
    QUARANTINED_SALES,
    REASON,
    SALE_COLUMNS_SQL,
    VALID,
)

_LATEST_CORRECTIONS = f"""(
    SELECT *, {IS_VALID} AS repairs FROM sale_corrections WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_id ORDER BY corrected_at DESC, correction_id DESC) = 1)"""

CORRECTIONS_UPSERT = f"""
    SELECT {SALE_COLUMNS_SQL}, {REASON} AS quarantine_reason, 'original' AS origin
    FROM raw_sales ANTI JOIN {_LATEST_CORRECTIONS} USING (sale_id)
    UNION ALL
    SELECT {SALE_COLUMNS_SQL}, {REASON},
           CASE WHEN sale_id IN (SELECT sale_id FROM raw_sales) THEN 'replaced' ELSE 'inserted' END
    FROM {_LATEST_CORRECTIONS}"""

QUARANTINE_REPROCESS = f"""
    SELECT sale_id, quarantined_rows, correction_id, outcome,
           CASE WHEN outcome = 'released' THEN customer_id END AS customer_id,
           CASE WHEN outcome = 'released' THEN total_amount END AS total_amount
    FROM (
        SELECT *, CASE WHEN sale_id IN (SELECT sale_id FROM {VALID}) THEN 'already_trusted'
                       WHEN correction_id IS NULL THEN 'no_correction'
                       WHEN NOT repairs THEN 'still_rejected' ELSE 'released' END AS outcome
        FROM (SELECT sale_id, count(*) AS quarantined_rows FROM ({QUARANTINED_SALES}) GROUP BY 1)
        LEFT JOIN {_LATEST_CORRECTIONS} USING (sale_id))"""

QUARANTINE_BACKLOG = f"""
    WITH repairs AS (SELECT * FROM sale_corrections WHERE {IS_VALID}),
    stays AS (
        SELECT quarantine_reason, arrived_at,
               (SELECT min(corrected_at) FROM repairs c
                WHERE c.sale_id = q.sale_id AND corrected_at >= arrived_at) AS left_at
        FROM ({QUARANTINED_SALES}) q),
    moves AS (
        SELECT quarantine_reason, arrived_at::DATE AS activity_date, 1 AS step FROM stays
        UNION ALL
        SELECT quarantine_reason, left_at::DATE, -1 FROM stays WHERE left_at IS NOT NULL)
    SELECT quarantine_reason, activity_date, count(*) FILTER (step = 1) AS entered_rows,
           count(*) FILTER (step = -1) AS released_rows,
           (sum(sum(step)) OVER (PARTITION BY quarantine_reason ORDER BY activity_date))::BIGINT
               AS backlog_rows
    FROM moves GROUP BY 1, 2"""

CORRECTION_IMPACT = f"""
    SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month,
           count(*) FILTER (NOT merged) AS sales_before, count(*) FILTER (merged) AS sales_after,
           coalesce(sum(total_amount) FILTER (NOT merged), 0)::DECIMAL(28,2) AS revenue_before,
           coalesce(sum(total_amount) FILTER (merged), 0)::DECIMAL(28,2) AS revenue_after,
           (revenue_after - revenue_before)::DECIMAL(28,2) AS revenue_change
    FROM (SELECT sale_date, total_amount, false AS merged FROM {VALID}
          UNION ALL
          SELECT sale_date, total_amount, true FROM ({CORRECTIONS_UPSERT})
          WHERE quarantine_reason IS NULL)
    GROUP BY 1"""
