SELECT sensor_id, timestamp, count(*) OVER span AS reading_count, avg(temperature) OVER span AS avg_temp,
       avg(humidity) OVER span AS avg_humidity, avg(co2) OVER span AS avg_co2
FROM {{best_copies of readings}}
WINDOW span AS (PARTITION BY sensor_id ORDER BY epoch_us(timestamp)
                RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
