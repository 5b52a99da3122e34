WITH points AS (
    SELECT sensor_id, timestamp::DATE AS day, avg(epoch_us(timestamp) % 86400000000) / 3600e6 AS t,
           avg(co2) - 420 AS excess
    FROM readings WHERE co2 IS NOT NULL GROUP BY 1, 2, time_bucket(INTERVAL 5 MINUTES, timestamp)
), steps AS (
    SELECT *, lag(excess) OVER w - excess AS fall,
           (excess > 0 AND excess < lag(excess) OVER w AND t - lag(t) OVER w < 1.001) IS TRUE AS falling
    FROM points WINDOW w AS (PARTITION BY sensor_id, day ORDER BY t)
), runs AS (
    SELECT *, count(*) FILTER (NOT falling) OVER (PARTITION BY sensor_id, day ORDER BY t) AS run
    FROM steps QUALIFY falling
), centred AS (
    SELECT *, t - sum(excess * t) OVER w / sum(excess) OVER w AS dt
    FROM runs WINDOW w AS (PARTITION BY sensor_id, day, run)
), decays AS (
    SELECT sensor_id, -sum(excess * dt * ln(excess)) / sum(excess * dt * dt) AS rate
    FROM centred GROUP BY sensor_id, day, run
    HAVING max(excess) - min(excess) > 50 AND sum(fall) - max(fall) > 25
)
SELECT sensor_id, count(rate) AS decays, quantile_cont(rate, 0.75) AS air_changes_per_hour
FROM (SELECT DISTINCT sensor_id FROM points) LEFT JOIN decays USING (sensor_id)
GROUP BY sensor_id
