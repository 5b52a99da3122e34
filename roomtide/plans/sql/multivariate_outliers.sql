-- Scores by successive residuals: temperature, then humidity given it, then CO2 given both.
WITH complete AS (FROM {{best_copies of readings}} WHERE temperature + humidity + co2 IS NOT NULL),
models AS (
    SELECT sensor_id, avg(temperature) AS mean_t, avg(humidity) AS mean_h, avg(co2) AS mean_c,
           stddev(temperature) AS sd_t, stddev(humidity) AS sd_h, stddev(co2) AS sd_c,
           corr(temperature, humidity) AS r_th, corr(temperature, co2) AS r_tc,
           1 - r_th * r_th AS left_h, (corr(humidity, co2) - r_th * r_tc) / left_h AS slope,
           1 - r_tc * r_tc - slope * slope * left_h AS left_c
    FROM complete
    WHERE timestamp < TIMESTAMP '2026-09-17'
    GROUP BY sensor_id
    HAVING count(*) >= 30 AND min(temperature) < max(temperature)
           AND min(humidity) < max(humidity) AND min(co2) < max(co2)
), residuals AS (
    SELECT *, (temperature - mean_t) / sd_t AS t, (humidity - mean_h) / sd_h - r_th * t AS h,
           (co2 - mean_c) / sd_c - r_tc * t - slope * h AS c
    FROM complete JOIN models USING (sensor_id)
    WHERE timestamp >= TIMESTAMP '2026-09-17' AND left_h * left_c >= 1e-6
)
SELECT sensor_id, timestamp, t * t + h * h / left_h + c * c / left_c AS score, score > 16.27 AS outlier
FROM residuals
