SELECT sensor_id, timestamp, temperature, humidity, co2 FROM {{curate_readings}}
