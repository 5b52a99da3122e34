SELECT id::VARCHAR AS sensor_id, row_number() OVER (ORDER BY id) AS list_position
FROM (SELECT DISTINCT sensor_id AS id FROM readings)
ORDER BY id
