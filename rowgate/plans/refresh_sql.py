"""DuckDB SQL for the results of the full refreshes."""

from rowgate.plans.sales_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    CLASSIFIED,
    IS_VALID,
    QUARANTINED_SALES,
    REVENUE,
    SALE_COLUMNS_SQL,
    TRUSTED,
    VALID,
    grade,
    percent,
)
from rowgate.schemas import TABLE_SCHEMAS

AUDITED_PUBLISH_RUN = f"""
    SELECT *, {grade("rejection_rate", "repeated_sale_ids > 0")} AS status,
           status IN ('SUCCESS', 'WARNING') AS published
    FROM (
        SELECT count(*) AS input_rows, (SELECT count(*) FROM {TRUSTED}) AS trusted_rows,
               count(quarantine_reason) AS quarantined_rows,
               count(*) FILTER (quarantine_reason = 'customer_id_null') AS null_customer_rows,
               count(*) FILTER (quarantine_reason = 'total_amount_negative') AS negative_total_rows,
               0::BIGINT AS join_added_rows, 0::BIGINT AS trusted_null_customers,
               (SELECT count(*) FROM (SELECT 1 FROM {VALID} GROUP BY sale_id HAVING count(*) > 1))
                   AS repeated_sale_ids,
               {percent("count(quarantine_reason)", "count(*)")} AS rejection_rate
        FROM {CLASSIFIED})"""

_DELIVERY_ORDER = ", ".join(
    f"{column} NULLS FIRST"
    for column in f"arrived_at, source_file, {SALE_COLUMNS_SQL}".split(", ")
)

DUPLICATE_SALE_QUARANTINE = f"""
    {QUARANTINED_SALES}
    UNION ALL
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY sale_id ORDER BY {_DELIVERY_ORDER}) > 1
                   THEN 'sale_id_repeated' END
    FROM {VALID}"""


def _describe_table_sql(table: str, extra_columns: str) -> str:
    columns = [
        (field.name, field.dataType.simpleString())
        for field in TABLE_SCHEMAS["raw_sales"]
    ]
    columns += [(name, "string") for name in extra_columns.split(", ")]
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {column_no} AS column_no, '{name}' AS column_name,
                   '{data_type}' AS data_type, count(*) AS table_rows, count({name}) AS filled_rows
            FROM "{table}" """
        for column_no, (name, data_type) in enumerate(columns, 1)
    )


CATALOG_LAYERS = f"""
    WITH "trusted" AS {TRUSTED}, "quarantine" AS ({QUARANTINED_SALES})
    {_describe_table_sql("trusted", ATTRIBUTE_COLUMNS_SQL)} UNION ALL {_describe_table_sql("quarantine", "quarantine_reason")}"""

TRUSTED_BY_MONTH = f"""
    SELECT coalesce(strftime(sale_date, '%Y-%m'), 'unknown') AS sale_month, count(*) AS sale_count,
           {REVENUE} AS revenue, count(customer_state) AS rows_with_state
    FROM {TRUSTED} GROUP BY 1"""

SERVED_AFTER_EACH_REFRESH = f"""
    WITH cutoffs(run_no, cutoff) AS (
        VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2025-10-01'), (3, TIMESTAMP 'infinity')),
    seen AS (
        SELECT run_no, total_amount, {IS_VALID} AS is_valid,
               row_number() OVER (
                   PARTITION BY run_no, is_valid, sale_id
                   ORDER BY arrived_at, source_file,
                            {SALE_COLUMNS_SQL.replace(",", " NULLS FIRST,")} NULLS FIRST
               ) = 1 AND is_valid AS is_trusted
        FROM cutoffs JOIN raw_sales ON arrived_at < cutoff),
    runs AS (
        SELECT run_no, count(*) FILTER (is_trusted) AS trusted_rows,
               count(*) FILTER (NOT is_trusted) AS quarantined_rows,
               (sum(total_amount) FILTER (is_trusted))::DECIMAL(28,2) AS revenue,
               {percent("quarantined_rows", "trusted_rows + quarantined_rows")} AS rate,
               {grade("rate", "run_no = 2 AND count(*) FILTER (is_valid) > trusted_rows")} AS status
        FROM cutoffs LEFT JOIN seen USING (run_no) GROUP BY run_no)
    SELECT r.run_no, r.status, p.run_no AS served_run, p.trusted_rows, p.quarantined_rows, p.revenue
    FROM runs r ASOF LEFT JOIN (FROM runs WHERE status IN ('SUCCESS', 'WARNING')) p
        ON r.run_no >= p.run_no"""
