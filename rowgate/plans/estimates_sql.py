"""DuckDB SQL for flagging previously seen sale ids, the only estimate with an exact result."""

SEEN_SALE_SCREEN = """
    SELECT *, arrival_month > min(arrival_month) OVER (PARTITION BY sale_id) AS maybe_seen
    FROM (SELECT DISTINCT strftime(arrived_at, '%Y-%m') AS arrival_month, sale_id
          FROM raw_sales WHERE sale_id IS NOT NULL)"""
