"""DuckDB SQL for sales column profiling."""

from rowgate.plans.sales_sql import SALE_COLUMNS_SQL, VALID

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS distinct_values,
               min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
               first(v ORDER BY n DESC, v)::VARCHAR AS top_value, coalesce(max(n), 0) AS top_rows
        FROM (SELECT {column} AS v, count(*) AS n FROM raw_sales WHERE v IS NOT NULL GROUP BY 1)"""
    for column in SALE_COLUMNS_SQL.split(", ")
)

SPELLING_VARIANTS = """
    SELECT column_name, variant, first(variant) OVER alike AS preferred,
           variant_rows, first(variant_rows) OVER alike AS preferred_rows
    FROM (SELECT column_name, variant, count(*) AS variant_rows
          FROM raw_sales
          UNPIVOT (variant FOR column_name IN (product, category, payment_method, status))
          GROUP BY 1, 2)
    WINDOW alike AS (
        PARTITION BY column_name,
                     trim(regexp_replace(lower(nfc_normalize(variant)), ' +', ' ', 'g'), ' ')
        ORDER BY variant_rows DESC, variant)
    QUALIFY variant <> preferred"""

MONTHLY_VALUE_DRIFT = """
    WITH shares AS (
        SELECT column_name, date_trunc('month', arrived_at) AS period, v,
               count(*) / sum(count(*)) OVER (PARTITION BY column_name, period) AS part
        FROM raw_sales
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (category, payment_method, status))
        GROUP BY 1, 2, 3),
    paired AS (
        SELECT column_name, period, sum(later) AS later, sum(earlier) AS earlier
        FROM (SELECT column_name, period, v, part AS later, 0 AS earlier FROM shares
              UNION ALL
              SELECT column_name, period + INTERVAL 1 MONTH, v, 0, part FROM shares)
        GROUP BY column_name, period, v)
    SELECT column_name, strftime(period, '%Y-%m') AS arrival_month,
           sum(abs(later - earlier)) / 2 AS drift,
           count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (later = 0) AS gone_values
    FROM paired GROUP BY 1, 2 HAVING sum(later) > 0 AND sum(earlier) > 0"""

TOTAL_MISMATCHES = f"""
    SELECT sale_id, source_file, quantity, unit_price, total_amount,
           (total_amount - quantity * unit_price::DECIMAL(28,2))::DECIMAL(30,2) AS difference
    FROM {VALID} WHERE difference <> 0"""

PRICE_OUTLIERS = f"""
    WITH priced AS (SELECT * FROM {VALID} WHERE unit_price IS NOT NULL),
    quartiles AS (
        SELECT product, list(unit_price ORDER BY unit_price) AS prices,
               prices[(count(*) + 3) // 4] AS q1, prices[(3 * count(*) + 3) // 4] AS q3,
               3 * (q3::DECIMAL(28,2) - q1) AS margin
        FROM priced GROUP BY product HAVING count(*) >= 10)
    SELECT sale_id, source_file, product, unit_price, q1, q3
    FROM priced JOIN quartiles USING (product)
    WHERE unit_price < q1 - margin OR unit_price > q3 + margin"""
