WITH filled AS (
    SELECT sensor_id, timestamp,
           last_value(temperature IGNORE NULLS) OVER series AS temperature,
           last_value(humidity IGNORE NULLS) OVER series AS humidity,
           last_value(co2 IGNORE NULLS) OVER series AS co2
    FROM {{best_copies of $source}}
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp NULLS FIRST ROWS UNBOUNDED PRECEDING)
), stepped AS (
    SELECT *, round(abs(temperature - lag(temperature) OVER series), 2) AS temp_delta,
           round(abs(humidity - lag(humidity) OVER series), 2) AS humid_delta,
           abs(co2 - lag(co2) OVER series) AS co2_delta
    FROM filled
    WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp NULLS FIRST)
)
SELECT *, temp_delta > 3 AS temp_anomaly, humid_delta > 4 AS humid_anomaly,
       co2_delta > 100 AS co2_anomaly, temp_anomaly OR humid_anomaly OR co2_anomaly AS anomaly
FROM stepped
