WITH fields AS (
    SELECT typed.kafka_timestamp::DATE AS arrival_date,
           unnest(['sensor_id', 'timestamp', 'temperature', 'humidity', 'co2']) AS field_name,
           unnest([raw.sensor_id, raw.timestamp, raw.temperature, raw.humidity, raw.co2]) AS sent_text,
           unnest([typed.sensor_id, epoch(typed.timestamp), typed.temperature, typed.humidity, typed.co2]) AS parsed,
           reasons
    FROM {{decode_raw}} raw JOIN {{judged_messages}} typed USING (message_id)
)
SELECT arrival_date, field_name, count(*) - count(sent_text) AS missing,
       count(sent_text) - count(parsed) AS unparseable,
       count(*) FILTER (list_contains(reasons, field_name || '_out_of_range')) AS out_of_range,
       count(parsed) - out_of_range AS good
FROM fields
GROUP BY 1, 2
