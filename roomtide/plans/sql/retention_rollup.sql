SELECT sensor_id, if(is_old, date_trunc('hour', timestamp), timestamp) AS timestamp,
       if(is_old, 'hourly', 'full') AS tier, count(*) AS reading_count,
       avg(temperature) AS temperature, avg(humidity) AS humidity, avg(co2) AS co2
FROM (SELECT *, timestamp < TIMESTAMP '2026-09-17' AS is_old FROM {{best_copies of readings}})
GROUP BY 1, 2, 3
