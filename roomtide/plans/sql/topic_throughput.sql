WITH sent AS (
    SELECT 'sensor_raw' AS topic, * FROM sensor_raw UNION ALL SELECT 'sensor_cleaned', * FROM sensor_cleaned
), counted AS (
    SELECT topic, value, date_trunc('hour', timestamp) AS hour_start,
           date_trunc('second', timestamp) AS second_start,
           count(*) OVER (PARTITION BY topic, second_start) AS in_second,
           count(*) OVER (PARTITION BY topic, hour_start, kafka_partition) AS in_partition
    FROM sent
)
SELECT topic, hour_start, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
       max(in_second) AS peak_per_second,
       first(second_start ORDER BY in_second DESC, second_start) AS peak_second,
       max(in_partition) / count(*) AS largest_partition_share
FROM counted
GROUP BY 1, 2
