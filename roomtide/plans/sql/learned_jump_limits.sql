WITH deltas AS (
    SELECT sensor_id, measure, timestamp < TIMESTAMP '2026-09-17' AS trains,
           round(abs(value - lag(value) OVER (PARTITION BY sensor_id, measure ORDER BY timestamp)), 2) AS delta
    FROM {{distinct_values}}
    QUALIFY delta IS NOT NULL
), limits AS (
    SELECT sensor_id, measure, count(*) AS train_count,
           list(delta ORDER BY delta)[(count(*) * 99 + 99) // 100] AS learned_limit
    FROM deltas WHERE trains GROUP BY 1, 2 HAVING train_count >= 100
)
SELECT limits.*, count(*) FILTER (NOT trains) AS test_count,
       count(*) FILTER (NOT trains AND delta > learned_limit) AS learned_flags,
       count(*) FILTER (NOT trains AND delta > CASE measure WHEN 'temperature' THEN 3
                                                            WHEN 'humidity' THEN 4 ELSE 100 END) AS fixed_flags
FROM limits JOIN deltas USING (sensor_id, measure)
GROUP BY ALL
