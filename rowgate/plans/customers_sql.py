"""DuckDB SQL equivalents of the customer jobs."""

from rowgate.plans.sales_sql import (
    NEWEST_FIRST,
    REVENUE,
    VALID,
    current,
    conflict_aggregates,
)

_ARRIVED_BEFORE_CUTOFF = "arrived_at < TIMESTAMP '2025-10-01'"
_NEW_ATTRIBUTES = """
    n.name AS customer_name, n.email AS customer_email,
    n.city AS customer_city, n.state AS customer_state"""
_ATTRIBUTES_DIFFER = """
    n.name IS DISTINCT FROM o.name OR n.email IS DISTINCT FROM o.email
    OR n.city IS DISTINCT FROM o.city OR n.state IS DISTINCT FROM o.state"""

CURRENT_CUSTOMERS = f"SELECT * FROM {current()}"

CUSTOMER_PREVIEW = f"{CURRENT_CUSTOMERS} ORDER BY customer_id NULLS FIRST LIMIT 40"

DUPLICATE_CUSTOMER_KEYS = """
    SELECT customer_id, count(*) AS version_rows,
           count(DISTINCT row(name, email, city, state, updated_at)) AS distinct_versions
    FROM customer_versions GROUP BY 1 HAVING count(*) > 1"""

UNKNOWN_CUSTOMERS = f"""
    SELECT customer_id, count(*) AS sale_count, {REVENUE} AS revenue,
           min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
    FROM {VALID} ANTI JOIN customer_versions USING (customer_id) GROUP BY 1"""

CUSTOMER_HISTORY_RANGES = f"""
    WITH daily AS (
        SELECT *, to_json([name, email, city, state])::VARCHAR AS content FROM customer_versions
        WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, updated_at ORDER BY {NEWEST_FIRST}) = 1),
    changes AS (
        SELECT * FROM daily
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY customer_id ORDER BY updated_at))
    SELECT customer_id, name, email, city, state, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM changes"""

ENRICH_AS_OF_SALE_DATE = f"""
    WITH known AS (
        SELECT * FROM (SELECT DISTINCT customer_id, sale_date FROM {VALID})
        JOIN customer_versions USING (customer_id) WHERE updated_at <= sale_date
        QUALIFY row_number() OVER (PARTITION BY customer_id, sale_date ORDER BY {NEWEST_FIRST}) = 1)
    SELECT sale_id, customer_id, sale_date, total_amount, {_NEW_ATTRIBUTES},
           updated_at AS version_date
    FROM {VALID} LEFT JOIN known n USING (customer_id, sale_date)"""

CUSTOMER_UPSERT = f"""
    SELECT n.*, CASE WHEN o.customer_id IS NULL THEN 'inserted'
                     WHEN {_ATTRIBUTES_DIFFER} OR n.updated_at IS DISTINCT FROM o.updated_at
                     THEN 'updated' ELSE 'unchanged' END AS action
    FROM {current("customer_id IS NOT NULL")} n
    LEFT JOIN {current(_ARRIVED_BEFORE_CUTOFF)} o ON o.customer_id = n.customer_id"""

LATE_CUSTOMER_REENRICH = f"""
    SELECT sale_id, s.customer_id, source_file, {_NEW_ATTRIBUTES},
           CASE WHEN o.customer_id IS NULL THEN 'resolved' ELSE 'changed' END AS change_kind
    FROM {VALID} s
    LEFT JOIN {current()} n ON n.customer_id = s.customer_id
    LEFT JOIN {current(_ARRIVED_BEFORE_CUTOFF)} o ON o.customer_id = s.customer_id
    WHERE {_ARRIVED_BEFORE_CUTOFF} AND ({_ATTRIBUTES_DIFFER})"""

CUSTOMER_VERSION_TIES = f"""
    SELECT customer_id, updated_at, {conflict_aggregates("name, email, city, state")}
    FROM (SELECT * FROM customer_versions WHERE customer_id IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1)
    GROUP BY 1, 2 HAVING version_count > 1"""
