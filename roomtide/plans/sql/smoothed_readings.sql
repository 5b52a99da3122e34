-- Folds the last 200 values; all earlier ones together weigh less than 1e-19.
WITH levels AS (
    SELECT sensor_id, timestamp, measure,
           list_reduce(recent, lambda level, latest: 0.2 * latest + 0.8 * level) AS level
    FROM (SELECT *, list(value) OVER (PARTITION BY sensor_id, measure ORDER BY timestamp ROWS 200 PRECEDING) AS recent
          FROM {{distinct_values}})
), wide AS (
    SELECT sensor_id, timestamp, max(level) FILTER (measure = 'temperature') AS temperature,
           max(level) FILTER (measure = 'humidity') AS humidity, max(level) FILTER (measure = 'co2') AS co2
    FROM (SELECT DISTINCT sensor_id, timestamp FROM readings) LEFT JOIN levels USING (sensor_id, timestamp)
    GROUP BY ALL
)
SELECT sensor_id, timestamp, last_value(temperature IGNORE NULLS) OVER series AS smooth_temp,
       last_value(humidity IGNORE NULLS) OVER series AS smooth_humidity,
       last_value(co2 IGNORE NULLS) OVER series AS smooth_co2
FROM wide
WINDOW series AS (PARTITION BY sensor_id ORDER BY timestamp)
