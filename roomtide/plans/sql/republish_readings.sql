SELECT sensor_id, date_trunc('millisecond', timestamp) AS timestamp,
       '{' || concat_ws(',',
           '"sensor_id":' || sensor_id,
           '"timestamp":' || strftime(timestamp, '"%Y-%m-%dT%H:%M:%S.%gZ"'),
           '"temperature":' || temperature,
           '"humidity":' || humidity,
           '"co2":' || co2,
           '"kafka_timestamp":' || strftime(kafka_timestamp, '"%Y-%m-%dT%H:%M:%S.%gZ"')) || '}' AS value
FROM readings
