"""DuckDB SQL for the run history reports."""

from rowgate.plans.sales_sql import grade, percent
from rowgate.sources.run_logs_sql import LOGS, RUNS

_REJECTION_RATE = percent("quarantined_rows", "input_rows")
_REASON_ROWS = (
    "CASE WHEN reasons IS NOT NULL THEN coalesce(list_sum(map_values(reasons)), 0) END"
)
_JOB_WINDOW = "PARTITION BY job_name ORDER BY executed_at"
_BASELINE_WINDOW = f"({_JOB_WINDOW} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"

RUN_HISTORY_LOAD = f"""
    SELECT log_key, job_name, readable, executed_at, input_rows, trusted_rows, quarantined_rows,
           rejection_rate, status, duration_seconds, cardinality(reasons)::INTEGER AS reason_count,
           ({_REASON_ROWS})::BIGINT AS reason_rows
    FROM {LOGS} WHERE readable
    UNION ALL BY NAME
    SELECT log_key, job_name, readable FROM {LOGS} WHERE NOT readable"""

SLOW_RUNS = f"""
    SELECT job_name, executed_at, input_rows, duration_seconds, status
    FROM {RUNS} WHERE duration_seconds > 20"""

RUN_LOG_AUDIT = f"""
    WITH logs AS {LOGS}, sound AS (SELECT *, {_REJECTION_RATE} AS rate FROM logs WHERE readable)
    SELECT log_key, 'unreadable' AS finding, job_name FROM logs WHERE NOT readable
    UNION ALL SELECT log_key, 'counts', job_name FROM sound
              WHERE input_rows <> trusted_rows::HUGEINT + quarantined_rows
    UNION ALL SELECT log_key, 'reasons', job_name FROM sound
              WHERE ({_REASON_ROWS}) IS DISTINCT FROM quarantined_rows
    UNION ALL SELECT log_key, 'rate', job_name FROM sound
              WHERE rejection_rate IS NULL OR abs(rejection_rate - rate) > 0.006
    UNION ALL SELECT log_key, 'status', job_name FROM sound
              WHERE status IS NULL OR status NOT IN ('FAILED', {grade("rate")})"""

QUALITY_DASHBOARD = f"""
    SELECT job_name, date_trunc('week', executed_at)::DATE AS week_start, count(*) AS run_count,
           sum(input_rows)::BIGINT AS input_rows, sum(quarantined_rows)::BIGINT AS quarantined_rows,
           {percent("sum(quarantined_rows)", "sum(input_rows)")} AS rejection_rate,
           count(*) FILTER (status = 'SUCCESS') AS success_runs,
           count(*) FILTER (status = 'WARNING') AS warning_runs,
           count(*) FILTER (status IN ('CRITICAL', 'FAILED')) AS blocked_runs,
           count(*) FILTER (duration_seconds > 20) AS slow_runs,
           avg(duration_seconds) AS mean_seconds
    FROM {RUNS} GROUP BY 1, 2"""

REASON_TREND = f"""
    WITH runs AS (SELECT *, date_trunc('month', executed_at) AS period FROM {RUNS}),
    months AS (SELECT period, sum(input_rows) AS month_input FROM runs GROUP BY 1),
    rates AS (
        SELECT period, entry.key AS reason, sum(entry.value)::BIGINT AS rejected_rows,
               {percent("sum(entry.value)", "month_input")} AS reason_rate
        FROM (SELECT period, unnest(map_entries(reasons)) AS entry FROM runs)
        JOIN months USING (period) GROUP BY period, reason, month_input)
    SELECT strftime(r.period, '%Y-%m') AS run_month, r.reason, r.rejected_rows, r.reason_rate,
           CASE WHEN m.period IS NOT NULL THEN coalesce(p.reason_rate, 0) END AS previous_rate
    FROM rates r
    LEFT JOIN months m ON m.period = r.period - INTERVAL 1 MONTH
    LEFT JOIN rates p ON p.period = m.period AND p.reason = r.reason"""

QUALITY_REGRESSIONS = f"""
    SELECT job_name, executed_at, {_REJECTION_RATE} AS rejection_rate, baseline_runs,
           rejected::DOUBLE * 100 / nullif(received, 0) AS baseline_rate,
           coalesce({_REJECTION_RATE} > 5 AND received > 0
                    AND quarantined_rows * received > 2 * rejected * input_rows, false) AS worsened
    FROM (SELECT *, (count(*) OVER recent)::INTEGER AS baseline_runs,
                 sum(input_rows) OVER recent AS received,
                 sum(quarantined_rows) OVER recent AS rejected
          FROM {RUNS} WINDOW recent AS {_BASELINE_WINDOW})"""

DURATION_REGRESSIONS = f"""
    SELECT job_name, executed_at, duration_seconds, baseline::DOUBLE AS baseline_seconds
    FROM (SELECT *, count(*) OVER recent AS earlier,
                 median(duration_seconds::DECIMAL(18,6)) OVER recent AS baseline
          FROM {RUNS} WHERE duration_seconds IS NOT NULL WINDOW recent AS {_BASELINE_WINDOW})
    WHERE earlier >= 5 AND duration_seconds::DECIMAL(18,6) > 1.5 * baseline"""

QUALITY_INCIDENTS = f"""
    WITH runs AS (
        SELECT *, {_REJECTION_RATE} AS rate, row_number() OVER ({_JOB_WINDOW}) AS turn,
               lead(executed_at) OVER ({_JOB_WINDOW}) AS next_at
        FROM {RUNS})
    SELECT job_name, min(executed_at) AS started_at, max(executed_at) AS last_bad_at,
           last(next_at ORDER BY executed_at) AS recovered_at, count(*) AS run_count,
           sum(quarantined_rows)::BIGINT AS quarantined_rows, max(rate) AS peak_rate,
           {grade("max(rate)")} AS severity
    FROM (SELECT *, turn - row_number() OVER ({_JOB_WINDOW}) AS spell FROM runs WHERE rate > 5)
    GROUP BY job_name, spell"""

LAST_GOOD_RUN = f"""
    SELECT job_name, max(executed_at) AS last_run_at,
           last(status ORDER BY executed_at) AS last_status, good_run_at,
           max(trusted_rows) FILTER (executed_at = good_run_at) AS good_trusted_rows,
           count(*) FILTER (good_run_at IS NULL OR executed_at > good_run_at) AS runs_since
    FROM (SELECT *, max(executed_at) FILTER (status IN ('SUCCESS', 'WARNING'))
                    OVER (PARTITION BY job_name) AS good_run_at FROM {RUNS})
    GROUP BY job_name, good_run_at"""
