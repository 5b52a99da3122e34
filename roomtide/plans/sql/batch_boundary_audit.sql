WITH batched AS (
    SELECT * REPLACE ({id: sensor_id, batch: date_trunc('hour', kafka_timestamp)} AS sensor_id) FROM readings
), per_key AS (
    SELECT sensor_id.id AS sensor_id, timestamp, count(*) AS copies, count(*) FILTER (anomaly) AS flagged
    FROM {{curated_rows of batched}}
    GROUP BY 1, 2
)
SELECT sensor_id, count(*) AS whole_rows, sum(copies)::BIGINT AS batched_rows,
       count(*) FILTER (anomaly) AS whole_anomalies, sum(flagged)::BIGINT AS batched_anomalies,
       count(*) FILTER (anomaly AND flagged = 0) AS missed,
       count(*) FILTER (anomaly IS NOT TRUE AND flagged > 0) AS spurious
FROM {{curate_readings}} JOIN per_key USING (sensor_id, timestamp)
GROUP BY sensor_id
