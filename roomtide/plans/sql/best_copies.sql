-- One row per sensor and timestamp: fewest nulls, then lowest measures.
SELECT sensor_id, timestamp, temperature, humidity, co2
FROM $source
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp
    ORDER BY (temperature IS NULL)::INT + (humidity IS NULL)::INT + (co2 IS NULL)::INT,
             temperature NULLS LAST, humidity NULLS LAST, co2 NULLS LAST) = 1
