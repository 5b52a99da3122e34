SELECT body ->> 'sensor_id' AS sensor_id, body ->> 'timestamp' AS timestamp,
       body ->> 'temperature' AS temperature, body ->> 'humidity' AS humidity,
       body ->> 'co2' AS co2, arrived_at AS kafka_timestamp, message_id
FROM {{json_objects of sensor_raw}}
