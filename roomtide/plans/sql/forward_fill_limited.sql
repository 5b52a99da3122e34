WITH ages AS (
    SELECT sensor_id, timestamp,
           epoch(timestamp - max(timestamp) FILTER (temperature IS NOT NULL) OVER series) AS temp_age_seconds,
           epoch(timestamp - max(timestamp) FILTER (humidity IS NOT NULL) OVER series) AS humid_age_seconds,
           epoch(timestamp - max(timestamp) FILTER (co2 IS NOT NULL) OVER series) AS co2_age_seconds
    FROM {{best_copies of readings}}
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp)
)
SELECT * REPLACE (if(temp_age_seconds <= 1800, temperature, NULL) AS temperature,
                  if(humid_age_seconds <= 1800, humidity, NULL) AS humidity,
                  if(co2_age_seconds <= 1800, co2, NULL) AS co2)
FROM {{forward_fill}} JOIN ages USING (sensor_id, timestamp)
