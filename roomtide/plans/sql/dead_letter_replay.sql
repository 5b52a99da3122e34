WITH retried AS (
    SELECT message_id, sensor_id,
           CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN TRY_CAST(sent AS TIMESTAMP)
                WHEN regexp_full_match(sent, '\d{10}') THEN epoch_ms(sent::BIGINT * 1000)
                WHEN regexp_full_match(sent, '\d{13}') THEN epoch_ms(sent::BIGINT) END AS timestamp,
           temperature, humidity, co2
    FROM {{judged_messages}}
    WHERE dlq_reason = 'timestamp_invalid'
)
SELECT * EXCLUDE (reasons) FROM {{judged_readings of retried}}
