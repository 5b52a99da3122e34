SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT sensor_id, lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS gap_start,
             timestamp AS gap_end
      FROM readings)
WHERE gap_seconds > 3600
