WITH passed AS (FROM {{stream_clean}} WHERE dlq_reason IS NULL)
SELECT sensor_id, alert_reason, timestamp
FROM {{raised_alerts of passed}}
ORDER BY timestamp DESC, sensor_id, alert_reason
LIMIT 50
