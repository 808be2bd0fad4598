"""DuckDB SQL that parses a table of CSV lines."""

SALE_TYPES = {
    "sale_id": "BIGINT",
    "customer_id": "BIGINT",
    "product": "VARCHAR",
    "category": "VARCHAR",
    "quantity": "INTEGER",
    "unit_price": "DECIMAL(18,2)",
    "total_amount": "DECIMAL(18,2)",
    "payment_method": "VARCHAR",
    "status": "VARCHAR",
    "sale_date": "DATE",
}
CUSTOMER_TYPES = {
    "customer_id": "BIGINT",
    "name": "VARCHAR",
    "email": "VARCHAR",
    "city": "VARCHAR",
    "state": "VARCHAR",
    "updated_at": "DATE",
}

_TYPE_PATTERNS = {
    "BIGINT": "-?[0-9]+",
    "INTEGER": "-?[0-9]+",
    "DECIMAL(18,2)": "-?[0-9]+([.][0-9][0-9]?)?",
    "DOUBLE": "-?[0-9]+([.][0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches_type(expr: str, sql_type: str) -> str:
    """Build a predicate that checks whether a string is null or a valid value of ``sql_type``."""
    if sql_type == "VARCHAR":
        return "true"
    range_check = ">= DATE '0001-01-01'" if sql_type == "DATE" else "IS NOT NULL"
    return f"""({expr} IS NULL OR coalesce(
        regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}') AND try_cast({expr} AS {sql_type}) {range_check},
        false))"""


def headers(table: str) -> str:
    """Select each file's header, with its raw and normalized column names."""
    return f"""(
        SELECT source_file, min(line_no) AS header_no, arg_min(line, line_no) AS header,
               string_split(regexp_replace(header, '^' || chr(65279), ''), ',') AS written,
               [lower(trim(name, ' ')) FOR name IN written] AS cleaned
        FROM {table} GROUP BY source_file)"""


def records(table: str) -> str:
    """Select each record with its parsed fields and flags for valid quoting and field count."""
    field_pattern = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""(
        SELECT source_file, line_no, line, header, cleaned,
               [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line || ',', '({field_pattern}),', 1)] AS fields,
               regexp_full_match(line || ',', '(?:(?:{field_pattern}),)*') AS well_quoted,
               well_quoted AND len(fields) = len(cleaned) AS well_split
        FROM {table} JOIN {headers(table)} USING (source_file)
        WHERE line_no > header_no AND line <> '')"""


def select_typed(
    table: str, types: dict[str, str], by_name: bool = False, **extra_columns: str
) -> str:
    """Select typed values and ``extra_columns`` for valid records, or the raw line if malformed."""
    fields = {name: f"fields[list_position(cleaned, '{name}')]" for name in types}
    header_check = "true" if by_name else f"header = '{','.join(types)}'"
    type_checks = " AND ".join(
        matches_type(fields[name], sql_type) for name, sql_type in types.items()
    )
    casts = {
        name: f"try_cast({fields[name]} AS {sql_type})"
        for name, sql_type in types.items()
    } | extra_columns
    select_list = ", ".join(
        f"CASE WHEN sound THEN {cast} END AS {name}" for name, cast in casts.items()
    )
    return f"""(
        SELECT source_file, {select_list}, CASE WHEN NOT sound THEN line END AS raw_line
        FROM (SELECT *, well_split AND {header_check} AND {type_checks} AS sound
              FROM {records(table)}))"""
