"""DuckDB SQL that parses the table of JSON run logs."""

_JSON_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_ISO_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?"
)


def _json_field_sql(name: str, json_types: str, sql_type: str) -> str:
    return f"""
        CASE WHEN json_type(doc, '$.{name}') IN {json_types}
             THEN try_cast(doc ->> '$.{name}' AS {sql_type}) END AS {name}"""


LOGS = f"""(
    SELECT *, coalesce(executed_at >= TIMESTAMP '0001-01-01' AND input_rows >= 0
                       AND trusted_rows >= 0 AND quarantined_rows >= 0, false) AS readable
    FROM (
        SELECT log_key, job_name,
               CASE WHEN regexp_full_match(doc ->> '$.executed_at', '{_ISO_TIMESTAMP_PATTERN}')
                    THEN try_cast(doc ->> '$.executed_at' AS TIMESTAMP) END AS executed_at,
               {_json_field_sql("input_rows", _JSON_INTEGER_TYPES, "BIGINT")},
               {_json_field_sql("trusted_rows", _JSON_INTEGER_TYPES, "BIGINT")},
               {_json_field_sql("quarantined_rows", _JSON_INTEGER_TYPES, "BIGINT")},
               {_json_field_sql("rejection_rate", _JSON_NUMERIC_TYPES, "DOUBLE")},
               {_json_field_sql("status", "('VARCHAR')", "VARCHAR")},
               {_json_field_sql("duration_seconds", _JSON_NUMERIC_TYPES, "DOUBLE")},
               CASE WHEN json_type(doc, '$.rejections_by_reason') = 'OBJECT'
                     AND len([t FOR t IN json_type(doc, '$.rejections_by_reason.*')
                              IF t NOT IN {_JSON_INTEGER_TYPES}]) = 0
                    THEN try_cast(doc -> '$.rejections_by_reason' AS MAP(VARCHAR, BIGINT))
               END AS reasons
        FROM (SELECT *, try_cast(body AS JSON) AS doc FROM run_logs)))"""

RUNS = f"""(
    SELECT * FROM {LOGS} WHERE readable
    QUALIFY row_number() OVER (PARTITION BY job_name, executed_at ORDER BY log_key) = 1)"""
