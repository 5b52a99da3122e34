WITH older AS (FROM {{legacy_in_current_types}})
SELECT sensor_id, timestamp, temperature, humidity, co2,
       CASE WHEN dlq_reason IS NOT NULL THEN dlq_reason
            WHEN present THEN 'already_present'
            WHEN row_number() OVER (
                PARTITION BY sensor_id, timestamp, dlq_reason
                ORDER BY (temperature IS NULL)::INT + (humidity IS NULL)::INT + (co2 IS NULL)::INT,
                         temperature NULLS LAST, humidity NULLS LAST, co2 NULLS LAST) = 1 THEN 'migrated'
            ELSE 'duplicate' END AS outcome
FROM {{judged_readings of older}}
LEFT JOIN (SELECT DISTINCT sensor_id, timestamp, true AS present FROM readings) USING (sensor_id, timestamp)
