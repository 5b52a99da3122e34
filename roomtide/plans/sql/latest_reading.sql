FROM {{forward_fill}} QUALIFY timestamp = max(timestamp) OVER (PARTITION BY sensor_id)
