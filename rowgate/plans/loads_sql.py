"""DuckDB SQL for the results of the incremental load and the backfill."""

from rowgate.plans.sales_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    CLASSIFIED,
    REASON,
    REVENUE,
    SALE_COLUMNS_SQL,
    VALID,
    current,
    enriched,
)


def _incremental_load_sql(load_no: int, start: str, end: str) -> str:
    cutoff_filter = f"arrived_at < TIMESTAMP '{end}'"
    new_sales = f"(SELECT * FROM {VALID} WHERE arrived_at >= TIMESTAMP '{start}' AND {cutoff_filter})"
    return f"SELECT {SALE_COLUMNS_SQL}, {ATTRIBUTE_COLUMNS_SQL}, {load_no} AS load_no FROM {enriched(new_sales, current(cutoff_filter))}"


INCREMENTAL_LOAD = f"""
    {_incremental_load_sql(1, "-infinity", "2025-07-01")}
    UNION ALL {_incremental_load_sql(2, "2025-07-01", "2025-10-01")}
    UNION ALL {_incremental_load_sql(3, "2025-10-01", "infinity")}"""

BACKFILL_MONTHS = f"""
    SELECT sale_month,
           CASE WHEN quarantine_reason IS NOT NULL THEN quarantine_reason
                WHEN total_amount IS NULL AND sale_month IN ('2025-03', '2025-04', '2025-05')
                THEN 'total_amount_null' ELSE 'trusted' END AS outcome,
           count(*) AS row_count, {REVENUE} AS amount
    FROM (SELECT *, coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month
          FROM {CLASSIFIED})
    GROUP BY 1, 2"""

_CORRECTED_SALES = f"""(
    WITH latest AS (
        SELECT {SALE_COLUMNS_SQL}, correction_id FROM sale_corrections WHERE sale_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sale_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
    SELECT *, coalesce({REASON}, CASE
        WHEN total_amount IS NULL AND sale_date BETWEEN '2025-03-01' AND '2025-05-31'
        THEN 'total_amount_null' END) AS quarantine_reason
    FROM (FROM latest
          UNION ALL SELECT {SALE_COLUMNS_SQL}, NULL FROM raw_sales ANTI JOIN latest USING (sale_id)))"""

LAYERS_AFTER_LIFECYCLE = f"""
    SELECT {SALE_COLUMNS_SQL}, correction_id, customer_state, quarantine_reason
    FROM {enriched(_CORRECTED_SALES, current(), "quarantine_reason IS NULL")}"""
