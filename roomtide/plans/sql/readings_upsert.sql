WITH sent AS (
    FROM {{cleaned_arrivals}}
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY arrived_at DESC, message_id DESC) = 1
)
SELECT sensor_id, timestamp,
       if(message_id IS NULL, kept.temperature, sent.temperature) AS temperature,
       if(message_id IS NULL, kept.humidity, sent.humidity) AS humidity,
       if(message_id IS NULL, kept.co2, sent.co2) AS co2,
       CASE WHEN kept.sensor_id IS NULL THEN 'inserted'
            WHEN message_id IS NOT NULL AND (kept.temperature, kept.humidity, kept.co2)
                 IS DISTINCT FROM (sent.temperature, sent.humidity, sent.co2) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {{best_copies of readings}} kept FULL JOIN sent USING (sensor_id, timestamp)
