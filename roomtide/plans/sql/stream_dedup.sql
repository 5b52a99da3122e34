SELECT message_id, sensor_id, timestamp, temperature, humidity, co2
FROM {{cleaned_arrivals}}
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY arrived_at, message_id) = 1
