-- One row per quarter of the day for each sensor that has all twelve means.
SELECT sensor_id, hour(timestamp) // 6 AS part,
       avg(temperature) AS mean_temp, avg(humidity) AS mean_humidity, avg(co2) AS mean_co2
FROM readings
GROUP BY 1, 2
QUALIFY count(mean_temp + mean_humidity + mean_co2) OVER (PARTITION BY sensor_id) = 4
