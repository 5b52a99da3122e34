WITH means AS (
    SELECT sensor_id, date_trunc('hour', timestamp) AS hour_start,
           avg(temperature) AS t, avg(humidity) AS h, avg(co2) AS c
    FROM readings GROUP BY ALL
), room_hours AS (
    SELECT building_id, room_id, hour_start,
           round(median(t), 6) AS t, round(median(h), 6) AS h, round(median(c), 6) AS c
    FROM means JOIN sensor_register USING (sensor_id)
    WHERE building_id IS NOT NULL AND room_id IS NOT NULL GROUP BY ALL
), room_days AS (
    SELECT building_id, room_id, hour_start::DATE AS reading_date, count(*) AS n,
           count(*) FILTER (t NOT BETWEEN 17 AND 26 OR h NOT BETWEEN 40 AND 60 OR c > 1500) AS bad
    FROM room_hours WHERE coalesce(t, h, c) IS NOT NULL GROUP BY ALL
)
SELECT building_id, reading_date, count(*) AS rooms, sum(n)::BIGINT AS room_hours,
       sum(bad)::BIGINT AS breach_hours, 1 - sum(bad) / sum(n) AS comfort_share,
       first(room_id ORDER BY bad DESC, room_id) FILTER (bad > 0) AS worst_room_id
FROM room_days GROUP BY building_id, reading_date
