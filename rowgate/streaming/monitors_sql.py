"""DuckDB SQL for the running totals, once their streams have caught up."""

from rowgate.plans.sales_sql import CLASSIFIED, REVENUE, VALID, grade, percent

_REJECTION_RATE = percent("count(quarantine_reason)", "count(*)")

REJECTION_WINDOWS = f"""
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS input_rows,
           count(quarantine_reason) AS quarantined_rows,
           {_REJECTION_RATE} AS rejection_rate, {grade(_REJECTION_RATE)} AS status
    FROM (SELECT quarantine_reason,
                 time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18]))
                     AS window_start
          FROM {CLASSIFIED})
    GROUP BY 1"""

DAILY_REVENUE = f"""
    SELECT sale_date, category, count(*) AS sale_count, sum(quantity)::BIGINT AS items_sold,
           {REVENUE} AS revenue
    FROM {VALID} GROUP BY 1, 2"""
