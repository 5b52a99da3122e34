SELECT reading_date, alert_reason,
       row_number() OVER (PARTITION BY reading_date, alert_reason ORDER BY alerts DESC, sensor_id)::INT AS sensor_rank,
       sensor_id, alerts, alerts / sum(alerts) OVER (PARTITION BY reading_date, alert_reason) AS alert_share
FROM (SELECT timestamp::DATE AS reading_date, alert_reason, sensor_id, count(*) AS alerts
      FROM {{threshold_alerts}} GROUP BY ALL)
QUALIFY sensor_rank <= 10
