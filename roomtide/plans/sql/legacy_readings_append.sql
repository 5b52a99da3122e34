FROM legacy_readings
UNION ALL
SELECT sensor_id, timestamp, temperature::VARCHAR::DECIMAL(7, 2), humidity::VARCHAR::DECIMAL(7, 2), co2
FROM readings
