SELECT sensor_id, date_trunc('millisecond', timestamp) AS timestamp,
       temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity, co2
FROM legacy_readings
