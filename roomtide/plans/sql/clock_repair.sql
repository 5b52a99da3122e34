WITH wrong AS (
    SELECT sensor_id, timestamp, temperature, humidity, co2, epoch_us(timestamp) AS shown,
           min(epoch_us(kafka_timestamp) - epoch_us(timestamp)) AS lag
    FROM readings, (SELECT min(kafka_timestamp) AS earliest, max(kafka_timestamp) AS latest FROM readings)
    WHERE timestamp NOT BETWEEN coalesce(kafka_timestamp, earliest) - INTERVAL 7 DAYS
                            AND coalesce(kafka_timestamp, latest) + INTERVAL 7 DAYS
    GROUP BY ALL
), stamped AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY sensor_id ORDER BY lag) AS bunch
    FROM (SELECT *, floor(lag / 120e6) - lag(floor(lag / 120e6)) OVER (PARTITION BY sensor_id ORDER BY lag) > 1 AS apart
          FROM wrong WHERE lag IS NOT NULL)
), bunches AS (
    SELECT sensor_id, bunch, min(lag) AS least_lag, min(shown) AS since, max(shown) - min(shown) AS span,
           max(shown + lag) - min(shown + lag) AS arrival_span, count(*) AS n
    FROM stamped GROUP BY ALL
), errors AS (
    SELECT *, max(least_lag) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY bunch) AS off
    FROM (SELECT *, bunch = 0 OR least_lag - max(least_lag) OVER w > 2 * 86400e6 + 120e6
                    OR (span > 0 AND 2 * arrival_span >= span AND since < min(since) OVER w + span / (n - 1)) AS opens
          FROM bunches
          WINDOW w AS (PARTITION BY sensor_id ORDER BY bunch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
), clocks AS (
    SELECT sensor_id, off, min(since) AS since, max(since + span) AS until FROM errors GROUP BY ALL
), assigned AS (
    SELECT {id: sensor_id, off: off} AS sensor_id, timestamp, temperature, humidity, co2
    FROM stamped JOIN errors USING (sensor_id, bunch)
    UNION ALL
    SELECT {id: sensor_id, off: first(off ORDER BY greatest(since - shown, shown - until, 0), off)},
           timestamp, temperature, humidity, co2
    FROM wrong LEFT JOIN clocks USING (sensor_id) WHERE lag IS NULL
    GROUP BY sensor_id, timestamp, temperature, humidity, co2
)
SELECT sensor_id.id AS sensor_id, timestamp, temperature, humidity, co2,
       timestamp + to_microseconds(sensor_id.off) AS repaired_time
FROM {{best_copies of assigned}}
