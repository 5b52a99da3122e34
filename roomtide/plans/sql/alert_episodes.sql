WITH kept AS (FROM {{best_copies of readings}}), runs AS (
    SELECT *, count(*) FILTER (NOT fires) OVER series AS run, lead(timestamp) OVER series AS next_time
    FROM {{rule_checks of kept}}
    WHERE checked IS NOT NULL
    WINDOW series AS (PARTITION BY sensor_id, alert_reason ORDER BY timestamp)
)
SELECT sensor_id, alert_reason, min(timestamp) AS started_at, max(timestamp) AS last_alert_at,
       last(next_time ORDER BY timestamp) AS cleared_at, count(*) AS reading_count,
       if(alert_reason LIKE '%high', max(checked), min(checked)) AS worst_value
FROM runs
WHERE fires
GROUP BY sensor_id, alert_reason, run
