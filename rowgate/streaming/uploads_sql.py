"""DuckDB SQL for the run requests and upload bursts."""

from rowgate.plans.deliveries_sql import TRIGGER_EVENTS

RUN_REQUESTS = f"SELECT * FROM {TRIGGER_EVENTS}"

UPLOAD_BURSTS = f"""
    WITH marked AS (
        SELECT *, regexp_replace(object_key, '/[^/]*$', '') AS folder,
               event_time - lag(event_time) OVER (PARTITION BY folder ORDER BY event_time)
                   > INTERVAL 10 MINUTE AS after_pause
        FROM {TRIGGER_EVENTS})
    SELECT folder, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
           count(*) AS trigger_count, sum(object_size)::BIGINT AS total_bytes
    FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY folder ORDER BY event_time) AS burst FROM marked)
    GROUP BY folder, burst"""
