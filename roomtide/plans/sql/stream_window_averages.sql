SELECT sensor_id, time_bucket(INTERVAL 15 MINUTES, timestamp) AS window_start, count(*) AS reading_count,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2) AS avg_co2
FROM readings
GROUP BY ALL
