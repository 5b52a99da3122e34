SELECT decoded.*, envelope.timestamp AS arrived_at
FROM {{decode_typed}} decoded JOIN sensor_cleaned envelope USING (message_id)
