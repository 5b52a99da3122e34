WITH coverage AS (
    SELECT sensor_id, timestamp::DATE AS reading_date, count(*) AS received,
           count(DISTINCT timestamp) AS distinct_readings, count(DISTINCT hour(timestamp)) AS hours_covered,
           count(*) FILTER (temperature IS NULL OR humidity IS NULL OR co2 IS NULL) AS incomplete
    FROM readings GROUP BY ALL
), alerted AS (
    SELECT sensor_id, timestamp::DATE AS reading_date, count(*) AS alerts
    FROM {{threshold_alerts}} GROUP BY ALL
), flagged AS (
    SELECT sensor_id, timestamp::DATE AS reading_date, count(*) FILTER (anomaly) AS anomalies
    FROM {{curate_readings}} GROUP BY ALL
)
SELECT * REPLACE (coalesce(alerts, 0) AS alerts)
FROM coverage LEFT JOIN alerted USING (sensor_id, reading_date) JOIN flagged USING (sensor_id, reading_date)
