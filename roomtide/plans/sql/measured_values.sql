-- One row per reading and measure that is not null.
FROM (SELECT sensor_id, timestamp, unnest(['temperature', 'humidity', 'co2']) AS measure,
             unnest([temperature, humidity, co2::DOUBLE]) AS value
      FROM $source)
WHERE value IS NOT NULL
