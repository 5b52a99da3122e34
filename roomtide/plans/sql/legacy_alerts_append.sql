FROM legacy_alerts
UNION ALL
SELECT sensor_id, timestamp, alert_reason[1], alert_reason FROM {{threshold_alerts}}
