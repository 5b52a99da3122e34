WITH RECURSIVE arrivals AS (FROM {{cleaned_arrivals}} WHERE sensor_id IS NOT NULL),
numbered AS MATERIALIZED (
    SELECT message_id, alert_reason, sensor_id, arrived_at AS notified_at,
           row_number() OVER (PARTITION BY sensor_id, alert_reason ORDER BY arrived_at, message_id) AS place
    FROM {{raised_alerts of arrivals}}
), notified AS (
    SELECT *, 0::BIGINT AS suppressed_before FROM numbered WHERE place = 1
    UNION ALL
    SELECT later.*, later.place - notified.place - 1
    FROM notified JOIN numbered later USING (sensor_id, alert_reason)
    WHERE later.notified_at >= notified.notified_at + INTERVAL 1 HOUR
    QUALIFY later.place = min(later.place) OVER (PARTITION BY later.sensor_id, later.alert_reason)
)
SELECT * EXCLUDE (place) FROM notified
