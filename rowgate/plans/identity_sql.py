"""DuckDB SQL for grouping customer ids by shared email."""

CUSTOMER_IDENTITY_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT * FROM (
            SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM customer_versions
            WHERE customer_id IS NOT NULL AND email LIKE '%@%')
        QUALIFY count(*) OVER (PARTITION BY address) <= 10),
    links AS (
        SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
        FROM uses a JOIN uses b USING (address)),
    reach(customer_id, other) AS (
        SELECT DISTINCT customer_id, customer_id FROM customer_versions
        WHERE customer_id IS NOT NULL
        UNION
        SELECT customer_id, b FROM reach JOIN links ON a = other)
    SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
