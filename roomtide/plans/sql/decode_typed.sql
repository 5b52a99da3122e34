SELECT CASE WHEN json_type(body, 'sensor_id') LIKE '%BIGINT'
            THEN TRY_CAST(body ->> 'sensor_id' AS INTEGER) END AS sensor_id,
       TRY_CAST(rtrim(body ->> 'timestamp', 'Z') AS TIMESTAMP) AS timestamp,
       CASE WHEN json_type(body, 'temperature') <> 'VARCHAR' OR (body ->> 'temperature') = 'NaN'
            THEN TRY_CAST(body ->> 'temperature' AS DOUBLE) END AS temperature,
       CASE WHEN json_type(body, 'humidity') <> 'VARCHAR' OR (body ->> 'humidity') = 'NaN'
            THEN TRY_CAST(body ->> 'humidity' AS DOUBLE) END AS humidity,
       CASE WHEN json_type(body, 'co2') LIKE '%BIGINT' THEN TRY_CAST(body ->> 'co2' AS INTEGER) END AS co2,
       TRY_CAST(rtrim(body ->> 'kafka_timestamp', 'Z') AS TIMESTAMP) AS kafka_timestamp,
       message_id
FROM {{json_objects of sensor_cleaned}}
