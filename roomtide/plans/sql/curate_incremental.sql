FROM {{curate_readings}}
JOIN (SELECT sensor_id, timestamp, count(*) AS copies FROM readings GROUP BY ALL) USING (sensor_id, timestamp)
