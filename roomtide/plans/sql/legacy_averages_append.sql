WITH hundredths AS (
    SELECT * REPLACE ((temperature::VARCHAR::DECIMAL(12, 2) * 100)::BIGINT AS temperature,
                      (humidity::VARCHAR::DECIMAL(12, 2) * 100)::BIGINT AS humidity)
    FROM {{best_copies of readings}}
)
FROM legacy_averages
UNION ALL
SELECT sensor_id, date_trunc('hour', timestamp), (round(avg(temperature)) / 100)::DECIMAL(7, 2),
       (round(avg(humidity)) / 100)::DECIMAL(7, 2), round(avg(co2))::INTEGER
FROM hundredths
GROUP BY 1, 2
