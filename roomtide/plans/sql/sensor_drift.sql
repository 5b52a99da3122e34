WITH offsets AS (
    SELECT *, level - median(level) OVER (PARTITION BY hour_start) AS from_fleet
    FROM (SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start, avg(temperature) AS level
          FROM readings WHERE temperature IS NOT NULL GROUP BY ALL)
), changes AS (
    SELECT later.sensor_id, later.from_fleet - earlier.from_fleet AS change
    FROM offsets earlier
    JOIN offsets later
        ON later.sensor_id = earlier.sensor_id AND later.hour_start = earlier.hour_start + INTERVAL 24 HOURS
)
SELECT sensor_id, count(*) AS hour_pairs, if(abs(median(change)) < 1e-6, 0, median(change)) AS drift_per_day
FROM changes
GROUP BY sensor_id
