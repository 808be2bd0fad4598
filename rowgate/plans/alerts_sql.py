"""DuckDB reference queries for the run history alerts."""

from rowgate.plans.sales_sql import percent
from rowgate.sources.run_logs_sql import RUNS

_ALARM_WINDOW = "PARTITION BY job_name, alarm ORDER BY executed_at"

QUALITY_ALERTS = f"""
    WITH runs AS {RUNS},
    tests AS (
        SELECT job_name, executed_at, 'blocked' AS alarm, status IN ('CRITICAL', 'FAILED') AS bad
        FROM runs
        UNION ALL SELECT job_name, executed_at, 'duration', duration_seconds > 20 FROM runs
        UNION ALL SELECT job_name, executed_at, 'rejection_rate',
                         {percent("quarantined_rows", "input_rows")} > 5 FROM runs),
    counted AS (
        SELECT job_name, executed_at, alarm,
               (count(*) FILTER (bad) OVER ({_ALARM_WINDOW} ROWS 4 PRECEDING))::INTEGER
                   AS breaching_runs
        FROM tests)
    SELECT *, CASE WHEN breaching_runs >= 3 THEN 'raised' ELSE 'cleared' END AS change
    FROM counted
    QUALIFY (breaching_runs >= 3) <> (lag(breaching_runs, 1, 0) OVER ({_ALARM_WINDOW}) >= 3)"""

MISSED_RUNS = f"""
    WITH runs AS {RUNS},
    pause_ends AS (
        SELECT job_name, executed_at, executed_at AS resumed_at FROM runs
        UNION ALL SELECT job_name, (SELECT max(executed_at) FROM runs), NULL FROM runs
                  GROUP BY job_name HAVING max(executed_at) < (SELECT max(executed_at) FROM runs)),
    pauses AS (
        SELECT *, lag(executed_at) OVER (PARTITION BY job_name ORDER BY executed_at) AS last_run_at,
               date_diff('second', last_run_at, executed_at) AS pause_seconds
        FROM pause_ends)
    SELECT job_name, last_run_at, resumed_at, pause_seconds,
           avg(pause_seconds) OVER recent AS usual_seconds
    FROM pauses
    WINDOW recent AS (
        PARTITION BY job_name ORDER BY executed_at ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
    QUALIFY count(pause_seconds) OVER recent >= 4
        AND pause_seconds * count(pause_seconds) OVER recent > 5 * sum(pause_seconds) OVER recent"""
