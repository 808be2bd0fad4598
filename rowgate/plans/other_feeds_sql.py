"""DuckDB SQL for the checks and lookups on tables other than sales."""

ORDER_TABLE_CHECKS = """
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'customer_not_null' AS check_name, count(*) AS violations
        FROM orders WHERE o_custkey IS NULL
        UNION ALL
        SELECT 'total_not_negative', count(*) FROM orders WHERE o_totalprice < 0
        UNION ALL
        SELECT 'customer_known', count(*) FROM orders ANTI JOIN customer ON o_custkey = c_custkey
        WHERE o_custkey IS NOT NULL
        UNION ALL
        SELECT 'order_known', count(*) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey
        UNION ALL
        SELECT 'line_key_unique', count(*)
        FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1))"""

LATEST_EVENT_PER_USER = """
    SELECT user_id, event_id, ts, event_type, value, props FROM events
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC NULLS LAST,
                 value DESC NULLS LAST, props DESC NULLS LAST) = 1"""
