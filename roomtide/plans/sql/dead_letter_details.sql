SELECT message_id, kafka_timestamp, dlq_reason, reasons, body IS NULL AS malformed, payload
FROM {{judged_messages}} JOIN {{json_objects of sensor_raw}} USING (message_id)
WHERE dlq_reason IS NOT NULL
