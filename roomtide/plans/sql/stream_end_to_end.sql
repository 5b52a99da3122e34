WITH published AS (FROM {{stream_clean}}), passed AS (FROM published WHERE dlq_reason IS NULL)
SELECT 'dead_letter' AS output_name, sensor_id, timestamp, temperature, humidity, co2,
       dlq_reason AS reason, NULL::BOOLEAN AS anomaly
FROM published
WHERE dlq_reason IS NOT NULL
UNION ALL
SELECT 'alert', sensor_id, timestamp, temperature, humidity, co2, alert_reason, NULL
FROM {{raised_alerts of passed}}
UNION ALL
SELECT 'metric', sensor_id, timestamp, temperature, humidity, co2, NULL, anomaly
FROM {{curated_rows of passed}}
