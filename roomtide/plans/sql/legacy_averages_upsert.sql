WITH computed AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS window_start, avg(temperature) AS avg_temp,
           avg(humidity) AS avg_humidity, avg(co2) AS avg_co2, 'computed' AS origin
    FROM {{best_copies of readings}}
    GROUP BY ALL
)
FROM computed
UNION ALL
SELECT *, 'stored' FROM legacy_averages ANTI JOIN computed USING (sensor_id, window_start)
