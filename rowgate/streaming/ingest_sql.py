"""DuckDB SQL for the output of the ingest streams, once they have caught up."""

from rowgate.plans.csv_feeds_sql import CSV_CUSTOMERS, CSV_SALES
from rowgate.plans.deliveries_sql import GRADED_FILES
from rowgate.plans.sales_sql import CLASSIFIED, current, enriched, grade, percent

FILE_ARRIVAL_INGEST = f"""
    SELECT * EXCLUDE (quarantine_reason), quarantine_reason
    FROM {enriched(CLASSIFIED, current(), "quarantine_reason IS NULL")}"""

FILE_ARRIVAL_GATED_RUNS = f"""
    SELECT *, if(status IN ('SUCCESS', 'WARNING'), trusted_rows, 0) AS published_rows
    FROM {GRADED_FILES}"""

_REJECTION_RATE = percent("count(quarantine_reason)", "count(s.source_file)")

CSV_FILE_REPORT = f"""
    SELECT f.source_file, count(s.source_file) AS input_rows,
           count(*) FILTER (quarantine_reason = 'malformed_row') AS malformed_rows,
           count(*) FILTER (quarantine_reason = 'customer_id_null') AS null_customer_rows,
           count(*) FILTER (quarantine_reason = 'total_amount_negative') AS negative_total_rows,
           count(s.source_file) FILTER (quarantine_reason IS NULL) AS trusted_rows,
           count(s.source_file) FILTER (quarantine_reason IS NULL AND c.customer_id IS NULL)
               AS unmatched_rows,
           {_REJECTION_RATE} AS rejection_rate, {grade(_REJECTION_RATE)} AS status
    FROM (SELECT DISTINCT source_file FROM sales_csv) f
    LEFT JOIN {CSV_SALES} s ON s.source_file = f.source_file
    LEFT JOIN {CSV_CUSTOMERS} c ON c.customer_id = s.customer_id
    GROUP BY 1"""
