WITH splits AS (
    SELECT sensor_id, timestamp AS shift_time,
           count(*) OVER earlier AS count_before, count(*) OVER later AS count_after,
           avg(temperature) OVER earlier AS mean_before, avg(temperature) OVER later AS mean_after,
           count_before * var_pop(temperature) OVER earlier
               + count_after * var_pop(temperature) OVER later AS misfit,
           count(DISTINCT temperature) OVER (PARTITION BY sensor_id) AS levels
    FROM {{best_copies of readings}}
    WHERE temperature IS NOT NULL
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY sensor_id ORDER BY timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (misfit, levels)
FROM splits
WHERE count_before >= 10 AND count_after >= 10 AND levels > 1
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(misfit, 8), shift_time) = 1
