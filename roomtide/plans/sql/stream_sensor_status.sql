SELECT sensor_id, timestamp, temperature, humidity, co2,
       count(*) OVER sensor AS messages, max(arrived_at) OVER sensor AS last_heard,
       last_heard < (SELECT max(timestamp) FROM sensor_cleaned) - INTERVAL 1 HOUR AS silent
FROM {{cleaned_arrivals}}
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, message_id DESC) = 1
