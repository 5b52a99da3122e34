SELECT * EXCLUDE (temp_anomaly, humid_anomaly, co2_anomaly, anomaly) FROM {{curate_readings}}
