SELECT sensor_id, date_trunc('millisecond', timestamp) AS timestamp, temperature, humidity, co2,
       date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp, dlq_reason
FROM {{judged_messages}}
