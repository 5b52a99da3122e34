SELECT sensor_id, alert_reason, timestamp
FROM {{threshold_alerts}}
ORDER BY timestamp DESC, sensor_id, alert_reason
LIMIT 50
