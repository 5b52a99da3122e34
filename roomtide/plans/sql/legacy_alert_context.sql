WITH found AS (
    SELECT entry.sensor_id, entry.timestamp, kept.timestamp AS reading_time, temperature, humidity, co2
    FROM (SELECT DISTINCT sensor_id, timestamp FROM legacy_alerts) entry
    ASOF JOIN {{best_copies of readings}} kept
        ON entry.sensor_id = kept.sensor_id AND entry.timestamp >= kept.timestamp
    WHERE entry.timestamp - kept.timestamp <= INTERVAL 1 HOUR
)
FROM legacy_alerts LEFT JOIN found USING (sensor_id, timestamp)
