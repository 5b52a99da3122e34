WITH around AS (
    SELECT *, lag(value) OVER series AS previous_value, lag(value, 2) OVER series AS earlier_value,
           lead(value) OVER series AS next_value,
           CASE measure WHEN 'temperature' THEN 3 WHEN 'humidity' THEN 4 ELSE 100 END AS far
    FROM {{distinct_values}}
    WINDOW series AS (PARTITION BY sensor_id, measure ORDER BY timestamp)
)
SELECT sensor_id, measure, timestamp, previous_value, value AS jump_value,
       CASE WHEN round(abs(previous_value - earlier_value), 2) > far
                 AND round(abs(value - earlier_value), 2) <= far THEN 'return'
            WHEN next_value IS NULL THEN 'open'
            WHEN round(abs(next_value - previous_value), 2) <= far THEN 'spike'
            ELSE 'step' END AS kind
FROM around
WHERE round(abs(value - previous_value), 2) > far
