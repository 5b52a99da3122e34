SELECT sensor_id, measure, timestamp, value AS point_value
FROM {{distinct_values}}
WINDOW period AS (PARTITION BY sensor_id, measure, date_trunc('hour', timestamp))
QUALIFY 1 IN (row_number() OVER (period ORDER BY timestamp), row_number() OVER (period ORDER BY timestamp DESC),
              row_number() OVER (period ORDER BY value, timestamp),
              row_number() OVER (period ORDER BY value DESC, timestamp))
