WITH older AS (FROM {{legacy_in_current_types}} WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL),
newer AS (FROM {{encode_roundtrip}}),
paired AS (
    SELECT sensor_id, timestamp, o.sensor_id IS NOT NULL AS in_older, n.sensor_id IS NOT NULL AS in_newer,
           coalesce(abs(o.temperature - n.temperature) < 0.005, o.temperature IS NOT DISTINCT FROM n.temperature)
           AND coalesce(abs(o.humidity - n.humidity) < 0.005, o.humidity IS NOT DISTINCT FROM n.humidity)
           AND o.co2 IS NOT DISTINCT FROM n.co2 AS agree
    FROM {{best_copies of older}} o FULL JOIN {{best_copies of newer}} n USING (sensor_id, timestamp)
)
SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
       count(*) FILTER (NOT in_newer) AS only_legacy, count(*) FILTER (NOT in_older) AS only_current,
       count(*) FILTER (in_older AND in_newer AND agree) AS agreeing,
       count(*) FILTER (in_older AND in_newer AND NOT agree) AS differing
FROM paired
GROUP BY ALL
