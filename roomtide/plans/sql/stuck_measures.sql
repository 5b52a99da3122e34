SELECT sensor_id, measure, min(timestamp) AS run_start, max(timestamp) AS run_end,
       value AS stuck_value, count(*) AS reading_count
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, measure ORDER BY timestamp)
                - row_number() OVER (PARTITION BY sensor_id, measure, value ORDER BY timestamp) AS run
      FROM {{distinct_values}})
GROUP BY sensor_id, measure, value, run
HAVING reading_count >= 5 AND run_end - run_start >= INTERVAL 1 HOUR
