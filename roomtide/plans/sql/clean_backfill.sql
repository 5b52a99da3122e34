SELECT message_id, sensor_id, timestamp, temperature, humidity, co2, kafka_timestamp,
       timestamp::DATE AS reading_date
FROM {{clean_valid}}
