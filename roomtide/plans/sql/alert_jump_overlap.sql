SELECT sensor_id, alert_reason, count(*) AS alerts, count(*) FILTER (jumped) AS with_jump,
       count(*) FILTER (NOT jumped) AS without_jump, count(*) FILTER (jumped IS NULL) AS undecided
FROM (SELECT sensor_id, alert_reason,
             CASE alert_reason[1] WHEN 't' THEN temp_anomaly WHEN 'h' THEN humid_anomaly ELSE co2_anomaly END AS jumped
      FROM {{threshold_alerts}} JOIN {{curate_readings}} USING (sensor_id, timestamp))
GROUP BY ALL
