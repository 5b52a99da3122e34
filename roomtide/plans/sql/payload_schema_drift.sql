SELECT field_name,
       CASE json_type(body, '/' || field_name)
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'decimal'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(json_type(body, '/' || field_name)) END AS json_type,
       count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('sensor_id', 'timestamp', 'temperature', 'humidity', 'co2') AS declared
FROM (SELECT *, unnest(json_keys(body)) AS field_name FROM {{json_objects of sensor_raw}})
GROUP BY 1, 2
