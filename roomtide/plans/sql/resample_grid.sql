WITH pairs AS (
    SELECT *, epoch_us(timestamp) AS micros, lead(epoch_us(timestamp)) OVER series AS next_micros,
           lead(value) OVER series AS next_value
    FROM {{distinct_values}}
    WINDOW series AS (PARTITION BY sensor_id, measure ORDER BY timestamp)
), points AS (
    SELECT *, if(grid = micros, value,
                 value + (next_value - value) * (grid - micros) / (next_micros - micros)) AS estimate
    FROM (SELECT *, (micros // 900000000 + unnest(range(5))) * 900000000 AS grid FROM pairs)
    WHERE grid = micros OR (grid > micros AND grid < next_micros AND next_micros - micros <= 3600000000)
)
SELECT sensor_id, make_timestamp(grid) AS grid_time,
       max(estimate) FILTER (measure = 'temperature') AS temperature,
       max(estimate) FILTER (measure = 'humidity') AS humidity, max(estimate) FILTER (measure = 'co2') AS co2
FROM points
GROUP BY ALL
