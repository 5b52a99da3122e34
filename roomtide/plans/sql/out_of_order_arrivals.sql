WITH timed AS (
    SELECT sensor_id, (epoch_us(kafka_timestamp) - epoch_us(timestamp)) / 1e6 AS lag_seconds,
           (max(epoch_us(timestamp)) OVER (
                PARTITION BY sensor_id ORDER BY epoch_us(kafka_timestamp)
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(timestamp)) / 1e6 AS lateness
    FROM readings
    WHERE kafka_timestamp IS NOT NULL
)
SELECT sensor_id, count(*) AS arrivals, count(*) FILTER (lateness > 0) AS late_arrivals,
       greatest(max(lateness), 0) AS max_lateness_seconds, median(lag_seconds) AS median_lag_seconds
FROM timed
GROUP BY sensor_id
