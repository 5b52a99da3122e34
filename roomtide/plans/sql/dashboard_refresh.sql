WITH metrics AS (FROM {{stream_curate_resumed}} WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL),
     chosen AS (FROM metrics WHERE sensor_id = (SELECT min(sensor_id) FROM metrics))
SELECT DISTINCT 'sensors' AS panel, sensor_id FROM metrics
UNION ALL BY NAME
(SELECT 'gauges' AS panel, sensor_id, timestamp, temperature, humidity, co2
 FROM chosen ORDER BY timestamp DESC, temperature, humidity, co2 LIMIT 1)
UNION ALL BY NAME
SELECT 'chart' AS panel, sensor_id, timestamp, avg(temperature) AS temperature,
       avg(humidity) AS humidity, avg(co2) AS co2
FROM chosen GROUP BY sensor_id, timestamp
UNION ALL BY NAME
(SELECT 'alerts' AS panel, sensor_id, timestamp, alert_reason
 FROM {{stream_alerts}} WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
 ORDER BY timestamp DESC, sensor_id, alert_reason LIMIT 50)
