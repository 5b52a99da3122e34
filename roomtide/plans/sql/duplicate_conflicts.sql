SELECT sensor_id, timestamp, count(*) AS copies, count(DISTINCT (temperature, humidity, co2)) AS versions,
       max(temperature) - min(temperature) AS temp_spread,
       max(humidity) - min(humidity) AS humid_spread, max(co2) - min(co2) AS co2_spread
FROM readings
GROUP BY 1, 2
HAVING copies > 1
