WITH means AS (
    SELECT sensor_id, room_id, date_trunc('hour', timestamp) AS hour_start, avg(humidity) AS mean
    FROM readings JOIN sensor_register USING (sensor_id) WHERE humidity IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT own.sensor_id, round(median(abs(own.mean - mate.mean)), 6) <= 1 AS agree
    FROM means own JOIN means mate USING (room_id, hour_start)
    WHERE own.sensor_id <> mate.sensor_id
    GROUP BY own.sensor_id, mate.sensor_id HAVING count(*) >= 12
)
SELECT sensor_id, room_id, count(agree) AS compared_mates, count(*) FILTER (agree) AS agreeing_mates,
       CASE WHEN listed IS NULL THEN 'unregistered' WHEN heard IS NULL THEN 'silent'
            WHEN room_id IS NULL THEN 'unplaced' WHEN compared_mates = 0 THEN 'unchecked'
            WHEN agreeing_mates > 0 THEN 'confirmed' ELSE 'suspect' END AS status
FROM (SELECT *, true AS listed FROM sensor_register)
FULL JOIN (SELECT DISTINCT sensor_id, true AS heard FROM readings) USING (sensor_id)
LEFT JOIN pairs USING (sensor_id)
GROUP BY sensor_id, room_id, listed, heard
