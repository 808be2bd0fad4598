"""DuckDB SQL for valid sales, rejected sales and current customers, plus shared fragments."""

SALE_COLUMNS_SQL = (
    "sale_id, customer_id, product, category, quantity, unit_price, total_amount,"
    " payment_method, status, sale_date"
)
CUSTOMER_COLUMNS_SQL = "customer_id, name, email, city, state, updated_at"
ATTRIBUTE_COLUMNS_SQL = "customer_name, customer_email, customer_city, customer_state"

IS_VALID = "(customer_id IS NOT NULL AND (total_amount IS NULL OR total_amount >= 0))"
REASON = """
    CASE WHEN customer_id IS NULL THEN 'customer_id_null'
         WHEN total_amount < 0 THEN 'total_amount_negative' END"""
NEWEST_FIRST = """
    updated_at DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST,
    city DESC NULLS LAST, state DESC NULLS LAST"""
REVENUE = "sum(total_amount)::DECIMAL(28,2)"

VALID = f"(SELECT * FROM raw_sales WHERE {IS_VALID})"
CLASSIFIED = f"(SELECT *, {REASON} AS quarantine_reason FROM raw_sales)"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, which is 0 if the denominator is not positive."""
    return f"(CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE * 100 / ({denominator}) ELSE 0 END)"


def grade(rate: str, failure_condition: str = "false") -> str:
    """Build SQL that maps a rejection rate to a run status using the default thresholds."""
    return f"""
        (CASE WHEN {failure_condition} THEN 'FAILED' WHEN {rate} > 30 THEN 'CRITICAL'
              WHEN {rate} > 5 THEN 'WARNING' ELSE 'SUCCESS' END)"""


def conflict_aggregates(columns: str) -> str:
    """Build SQL aggregates summarizing a group's conflicts in the comma-separated ``columns``."""
    conflict_cases = ", ".join(
        f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
        for name in columns.split(", ")
    )
    return f"""
        count(*) AS row_count, count(DISTINCT row({columns})) AS version_count,
        concat_ws(',', {conflict_cases}) AS differing_columns"""


def current(condition: str = "true", versions: str = "customer_versions") -> str:
    """Build a subquery for each customer's latest version among those matching ``condition``."""
    return f"""(
        SELECT {CUSTOMER_COLUMNS_SQL} FROM {versions} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {NEWEST_FIRST}) = 1)"""


def enriched(sales: str, customers: str, condition: str = "true") -> str:
    """Build a subquery adding customer attributes to sales, null unless ``condition`` is true."""
    return f"""(
        SELECT s.*, c.name AS customer_name, c.email AS customer_email,
               c.city AS customer_city, c.state AS customer_state
        FROM {sales} s
        LEFT JOIN {customers} c ON c.customer_id = CASE WHEN {condition} THEN s.customer_id END)"""


TRUSTED = enriched(VALID, current())

TRUSTED_SALES = f"SELECT * FROM {TRUSTED}"

QUARANTINED_SALES = f"SELECT * FROM {CLASSIFIED} WHERE quarantine_reason IS NOT NULL"
