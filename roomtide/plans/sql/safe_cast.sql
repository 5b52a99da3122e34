SELECT message_id, sensor_id, temperature, humidity, co2 FROM {{judged_messages}}
