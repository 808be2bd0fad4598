"""DuckDB SQL for the effects of configured and suggested rules."""

from rowgate.plans.sales_sql import REVENUE, SALE_COLUMNS_SQL, VALID

_NUMERIC_COLUMNS = ("sale_id", "customer_id", "quantity", "unit_price", "total_amount")
_STRING_COLUMNS = ("product", "category", "payment_method", "status", "source_file")


def _column_by_name_sql(columns: tuple[str, ...], template: str) -> str:
    cases = " ".join(
        f"WHEN '{column}' THEN {template.format(column)}" for column in columns
    )
    return f"(CASE column_name {cases} END)"


_RULE_VIOLATION_CTES = f"""
    WITH sales AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM raw_sales),
    fired AS (
        SELECT row_no, rule_id, reason, stage FROM sales JOIN quality_rules ON CASE kind
            WHEN 'not_null'
            THEN {_column_by_name_sql((*_NUMERIC_COLUMNS, *_STRING_COLUMNS, "sale_date", "arrived_at"), "{} IS NULL")}
            WHEN 'min' THEN {_column_by_name_sql(_NUMERIC_COLUMNS, "{}::DECIMAL(30,2)")} < bound
            WHEN 'max' THEN {_column_by_name_sql(_NUMERIC_COLUMNS, "{}::DECIMAL(30,2)")} > bound
            WHEN 'one_of' THEN NOT list_contains(allowed, {_column_by_name_sql(_STRING_COLUMNS, "{}")})
            WHEN 'max_length' THEN length({_column_by_name_sql(_STRING_COLUMNS, "{}")}) > bound END),
    judged AS (
        SELECT * FROM sales LEFT JOIN (
            SELECT row_no, min(rule_id) FILTER (stage = 'active') AS rule_id,
                   arg_min(reason, rule_id) FILTER (stage = 'active') AS reason_now,
                   arg_min(reason, rule_id) FILTER (stage IN ('active', 'proposed')) AS reason_after
            FROM fired GROUP BY 1) USING (row_no))"""

CONFIGURED_RULE_SPLIT = f"""
    {_RULE_VIOLATION_CTES} SELECT {SALE_COLUMNS_SQL}, rule_id, reason_now AS quarantine_reason FROM judged"""

RULE_CHANGE_IMPACT = f"""
    {_RULE_VIOLATION_CTES}
    SELECT reason_now, reason_after, count(*) AS row_count, {REVENUE} AS amount
    FROM judged GROUP BY 1, 2"""

RULE_SCORECARD = f"""
    {_RULE_VIOLATION_CTES},
    marked AS (
        SELECT row_no, rule_id, NOT EXISTS (
            SELECT 1 FROM fired o
            WHERE o.row_no = f.row_no AND o.rule_id <> f.rule_id AND o.stage = 'active') AS alone
        FROM fired f)
    SELECT rule_id, reason, stage, count(row_no) AS violations,
           count(*) FILTER (alone) AS sole_violations,
           count(row_no) * 100 / (SELECT greatest(count(*), 1) FROM sales) AS violation_rate
    FROM quality_rules LEFT JOIN marked USING (rule_id) GROUP BY 1, 2, 3"""


def _suggested_rule_sql(
    column: str, training_query: str, violation_condition: str
) -> str:
    return f"""(
        WITH v AS (
            SELECT {column} AS x, arrived_at < TIMESTAMP '2025-10-01' AS train
            FROM {VALID} WHERE x IS NOT NULL),
        learned AS ({training_query})
        SELECT '{column}' AS column_name, low_bound, high_bound, allowed_values,
               (SELECT count(*) FROM v WHERE NOT train) AS test_values,
               (SELECT count(*) FROM v WHERE NOT train AND {violation_condition}) AS violations
        FROM learned WHERE EXISTS (SELECT 1 FROM v WHERE train))"""


_LEARNED_RANGE = """
    SELECT list(x ORDER BY x)[(count(*) + 999) // 1000]::DECIMAL(18,2) AS low_bound,
           list(x ORDER BY x)[(999 * count(*) + 999) // 1000]::DECIMAL(18,2) AS high_bound,
           NULL::VARCHAR AS allowed_values
    FROM v WHERE train"""
_COMMON_VALUES = """(
    SELECT x FROM v WHERE train GROUP BY x
    HAVING count(*) * 100 >= (SELECT count(*) FROM v WHERE train))"""
_LEARNED_VALUES = f"""
    SELECT NULL::DECIMAL(18,2) AS low_bound, NULL::DECIMAL(18,2) AS high_bound,
           coalesce(string_agg(x, ',' ORDER BY x), '') AS allowed_values
    FROM {_COMMON_VALUES}"""

_OUT_OF_RANGE = "x NOT BETWEEN low_bound AND high_bound"

SUGGESTED_RULES = " UNION ALL ".join(
    [
        _suggested_rule_sql(column, _LEARNED_RANGE, _OUT_OF_RANGE)
        for column in _NUMERIC_COLUMNS[2:]
    ]
    + [
        _suggested_rule_sql(column, _LEARNED_VALUES, f"x NOT IN {_COMMON_VALUES}")
        for column in _STRING_COLUMNS[1:4]
    ]
)
