"""DuckDB SQL for the run duration regression model."""

from rowgate.sources.run_logs_sql import RUNS

RUN_DURATION_MODEL = f"""
    SELECT job_name, run_count, CASE WHEN varied THEN intercept END AS fixed_seconds,
           CASE WHEN varied THEN slope * 1e6 END AS seconds_per_million,
           CASE WHEN varied THEN intercept + slope * 2 * largest END AS seconds_at_double
    FROM (SELECT job_name, count(*) AS run_count, count(DISTINCT input_rows) > 1 AS varied,
                 regr_intercept(duration_seconds, input_rows) AS intercept,
                 regr_slope(duration_seconds, input_rows) AS slope, max(input_rows) AS largest
          FROM {RUNS} WHERE duration_seconds IS NOT NULL GROUP BY 1)"""
