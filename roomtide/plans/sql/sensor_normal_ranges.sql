WITH RECURSIVE remaining AS (
    SELECT sensor_id, measure, value, count(*) OVER (PARTITION BY sensor_id, measure) AS total, 0 AS passes
    FROM {{measured_values of readings}}
    UNION ALL
    SELECT sensor_id, measure, value, total, passes + 1
    FROM remaining
    WHERE passes < 10
    WINDOW series AS (PARTITION BY sensor_id, measure)
    QUALIFY min(value) OVER series = max(value) OVER series
            OR abs(value - avg(value) OVER series) <= 3 * stddev_samp(value) OVER series
)
SELECT sensor_id, measure, count(*) AS kept, max(total) - count(*) AS removed,
       min(value) AS normal_low, max(value) AS normal_high, avg(value) AS normal_mean
FROM remaining
WHERE passes = 10
GROUP BY 1, 2
