SELECT timestamp, avg(humidity) AS humidity, avg(temperature) AS temperature, avg(co2) AS co2_level
FROM readings
WHERE sensor_id = (SELECT min(sensor_id) FROM readings)
GROUP BY timestamp
ORDER BY timestamp
