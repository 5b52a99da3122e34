SELECT sensor_id, date_trunc('millisecond', timestamp) AS timestamp, temperature, humidity, co2
FROM {{clean_typed}}
WHERE dlq_reason IS NULL
