WITH spaced AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS quiet
    FROM {{threshold_alerts}}
), numbered AS (
    SELECT *, count(*) FILTER (quiet > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY sensor_id ORDER BY timestamp) AS incident
    FROM spaced
)
SELECT sensor_id, min(timestamp) AS first_alert_at, max(timestamp) AS last_alert_at,
       count(*) AS alerts, count(DISTINCT alert_reason)::INT AS reason_count
FROM numbered
GROUP BY sensor_id, incident
