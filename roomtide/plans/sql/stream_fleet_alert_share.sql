SELECT time_bucket(INTERVAL 15 MINUTES, timestamp) - to_minutes(back) AS window_start, alert_reason,
       count(DISTINCT sensor_id) FILTER (fires) AS alerting_sensors,
       count(DISTINCT sensor_id) AS reporting_sensors,
       alerting_sensors / reporting_sensors AS alert_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {{rule_checks of readings}})
GROUP BY 1, 2
HAVING alerting_sensors > 0
