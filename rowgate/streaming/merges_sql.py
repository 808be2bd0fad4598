"""DuckDB SQL for the merged tables, once their streams have caught up."""

from rowgate.plans.sales_sql import IS_VALID, QUARANTINED_SALES, current

CUSTOMERS_WITH_VERSION_COUNTS = f"""
    SELECT * FROM {current()}
    JOIN (SELECT customer_id, count(*) AS versions_seen FROM customer_versions GROUP BY 1)
    USING (customer_id)"""

CORRECTION_MATCHES = f"""
    SELECT sale_id, source_file, arrived_at, quarantine_reason, correction_id, corrected_at, repairs
    FROM ({QUARANTINED_SALES})
    JOIN (SELECT DISTINCT correction_id, sale_id, corrected_at, {IS_VALID} AS repairs
          FROM sale_corrections) USING (sale_id)
    WHERE corrected_at BETWEEN arrived_at AND arrived_at + INTERVAL 168 HOUR"""
