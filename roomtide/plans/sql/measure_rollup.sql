SELECT ['sensor_day', 'sensor', 'day', 'all'][grouping(sensor_id, reading_date) + 1] AS grain,
       sensor_id, reading_date, measure, count(*) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM (SELECT *, timestamp::DATE AS reading_date FROM {{distinct_values}})
GROUP BY measure, CUBE (sensor_id, reading_date)
