WITH held AS (
    SELECT *, least(next_time, timestamp + INTERVAL 1 HOUR) AS held_until,
           unnest([timestamp::DATE, timestamp::DATE + 1]) AS breach_date
    FROM (SELECT *, lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS next_time
          FROM {{best_copies of readings}})
    WHERE next_time IS NOT NULL
), parts AS (
    SELECT *, greatest(0, epoch_us(least(held_until, (breach_date + 1)::TIMESTAMP))
                          - epoch_us(greatest(timestamp, breach_date::TIMESTAMP))) AS micros
    FROM held
)
SELECT sensor_id, breach_date, alert_reason, sum(micros) FILTER (fires) / 1e6 AS breach_seconds,
       sum(micros) FILTER (checked IS NOT NULL) / 1e6 AS observed_seconds
FROM {{rule_checks of parts}}
GROUP BY 1, 2, 3
HAVING breach_seconds > 0
