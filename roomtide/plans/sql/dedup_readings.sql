SELECT kept.*, CASE WHEN count(kafka_timestamp) = count(*) THEN min(kafka_timestamp) END AS kafka_timestamp
FROM {{best_copies of readings}} kept JOIN readings copy USING (sensor_id, timestamp)
WHERE (kept.temperature, kept.humidity, kept.co2)
      IS NOT DISTINCT FROM (copy.temperature, copy.humidity, copy.co2)
GROUP BY ALL
