WITH numbers AS (
    SELECT *, list_transform(
                  json_extract(body, ['temperature', 'humidity', 'co2']),
                  lambda field: CASE WHEN json_type(field) <> 'VARCHAR' OR (field ->> '$') IN ('NaN', 'Infinity')
                                     THEN TRY_CAST(field ->> '$' AS DOUBLE) END) AS measures
    FROM {{json_objects of sensor_raw}}
), strictly_typed AS (
    SELECT CASE WHEN json_type(body, 'sensor_id') LIKE '%BIGINT'
                THEN TRY_CAST(body ->> 'sensor_id' AS INTEGER) END AS sensor_id,
           timestamp, measures[1] AS temperature, measures[2] AS humidity, measures[3] AS co2
    FROM numbers JOIN {{parse_timestamp_formats}} USING (message_id)
)
SELECT * EXCLUDE (reasons) FROM {{judged_readings of strictly_typed}}
