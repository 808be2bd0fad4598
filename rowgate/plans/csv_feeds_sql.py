"""DuckDB SQL equivalents of the CSV jobs, run against tables of raw CSV lines."""

from rowgate.plans.sales_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    REASON,
    SALE_COLUMNS_SQL,
    current,
    enriched,
)
from rowgate.sources.csv_sql import (
    CUSTOMER_TYPES,
    SALE_TYPES,
    matches_type,
    headers,
    records,
    select_typed,
)

CSV_CUSTOMERS = current(
    "raw_line IS NULL", select_typed("customers_csv", CUSTOMER_TYPES)
)
CSV_SALES = f"""(
    SELECT *, CASE WHEN raw_line IS NOT NULL THEN 'malformed_row' ELSE {REASON} END
              AS quarantine_reason
    FROM {select_typed("sales_csv", SALE_TYPES)})"""

LAYERS_FROM_CSV = f"""
    SELECT {SALE_COLUMNS_SQL}, {ATTRIBUTE_COLUMNS_SQL}, quarantine_reason, raw_line
    FROM {enriched(CSV_SALES, CSV_CUSTOMERS, "quarantine_reason IS NULL")}"""

RECORDS_BY_HEADER = f"""
    SELECT * FROM {select_typed("sales_csv", SALE_TYPES | {"channel": "VARCHAR"}, by_name=True)}"""

_EXTRAS = f"""nullif(array_to_string(
    [n || '=' || fields[list_position(cleaned, n)] FOR n IN list_sort(list_distinct(cleaned))
     IF n NOT IN {["", *SALE_TYPES]}], ';'), '')"""

LAYERS_WITH_EXTRAS = f"""
    SELECT source_file, {SALE_COLUMNS_SQL}, extras,
           CASE WHEN raw_line IS NOT NULL THEN 'malformed_row' ELSE {REASON} END
               AS quarantine_reason
    FROM {select_typed("sales_csv", SALE_TYPES, by_name=True, extras=_EXTRAS)}"""


def _inferred_types_sql(feed: str) -> str:
    table = f"{feed}_csv"
    return f"""
        SELECT '{feed}' AS feed, source_file, column_no::INTEGER AS column_no, column_name,
               count(v) AS filled_values,
               CASE WHEN count(v) = 0 THEN 'string'
                    WHEN bool_and({matches_type("v", "INTEGER")}) THEN 'int'
                    WHEN bool_and({matches_type("v", "BIGINT")}) THEN 'bigint'
                    WHEN bool_and({matches_type("v", "DOUBLE")}) THEN 'double'
                    WHEN bool_and({matches_type("v", "DATE")}) THEN 'date'
                    ELSE 'string' END AS inferred_type
        FROM (SELECT source_file, unnest(written) AS column_name,
                     generate_subscripts(written, 1) AS column_no FROM {headers(table)})
        LEFT JOIN (SELECT source_file, unnest(fields) AS v,
                          generate_subscripts(fields, 1) AS column_no
                   FROM {records(table)} WHERE well_split) USING (source_file, column_no)
        GROUP BY source_file, column_no, column_name"""


def _malformed_causes_sql(feed: str, column_types: dict[str, str]) -> str:
    type_mismatch_cases = " ".join(
        f"WHEN NOT {matches_type(f'fields[{position}]', sql_type)} THEN '{column}'"
        for position, (column, sql_type) in enumerate(column_types.items(), 1)
    )
    return f"""
        SELECT '{feed}' AS feed, source_file, cause,
               CASE WHEN cause = 'value' THEN misfit END AS column_name,
               count(*) AS record_count, min(line_no) AS first_line_no
        FROM (SELECT *, CASE {type_mismatch_cases} END AS misfit,
                     CASE WHEN header <> '{",".join(column_types)}' THEN 'header'
                          WHEN NOT well_quoted THEN 'quoting' WHEN NOT well_split THEN 'field_count'
                          WHEN misfit IS NOT NULL THEN 'value' END AS cause
              FROM {records(f"{feed}_csv")})
        WHERE cause IS NOT NULL GROUP BY ALL"""


MALFORMED_LINE_CAUSES = f"""
    {_malformed_causes_sql("sales", SALE_TYPES)} UNION ALL {_malformed_causes_sql("customers", CUSTOMER_TYPES)}"""

CSV_SCHEMA_INFERENCE = (
    f"{_inferred_types_sql('sales')} UNION ALL {_inferred_types_sql('customers')}"
)

CSV_HEADER_DRIFT = f"""
    SELECT source_file,
           coalesce(array_to_string([n FOR n IN wanted IF n NOT IN cleaned], ','), '')
               AS missing_columns,
           coalesce(array_to_string([n FOR n IN cleaned IF n NOT IN wanted], ','), '')
               AS extra_columns,
           places <> list_sort(places) AS reordered,
           cleaned <> string_split(header, ',') AS restyled,
           (SELECT count(*) FROM sales_csv l
            WHERE l.source_file = h.source_file AND line_no > header_no AND line <> '')
               AS record_count
    FROM (SELECT *, {list(SALE_TYPES)} AS wanted,
                 [list_position(cleaned, n) FOR n IN wanted IF n IN cleaned] AS places
          FROM {headers("sales_csv")}) h
    WHERE header <> array_to_string(wanted, ',')"""
