"""DuckDB SQL for the revenue reports."""

from rowgate.plans.sales_sql import REVENUE, TRUSTED, VALID

REVENUE_BY_CATEGORY = f"""
    SELECT category, count(*) AS sale_count, sum(quantity)::BIGINT AS items_sold,
           {REVENUE} AS revenue,
           ((((sum(total_amount) * 1000)::HUGEINT // count(total_amount) + 5) // 10)::DECIMAL(30,0)
               * 0.01)::DECIMAL(18,2) AS average_ticket
    FROM {VALID} GROUP BY 1 ORDER BY revenue DESC NULLS LAST"""

REVENUE_BY_PAYMENT = f"""
    SELECT payment_method, count(*) AS sale_count, {REVENUE} AS revenue
    FROM {VALID} GROUP BY 1 ORDER BY revenue DESC NULLS LAST"""

REVENUE_BY_STATE = f"""
    SELECT customer_state, count(*) AS sale_count, {REVENUE} AS revenue
    FROM {TRUSTED} GROUP BY 1 ORDER BY revenue DESC NULLS LAST"""

REVENUE_CUBE = f"""
    SELECT grouping(category, customer_state, payment_method)::INTEGER AS rolled_up,
           category, customer_state, payment_method, count(*) AS sale_count, {REVENUE} AS revenue
    FROM {TRUSTED} GROUP BY CUBE (category, customer_state, payment_method) HAVING count(*) > 0"""
