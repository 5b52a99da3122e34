WITH profiles AS (FROM {{climate_profiles}}), pairs AS (
    SELECT own.sensor_id, other.sensor_id AS neighbor_id,
           sqrt(sum(((own.mean_temp - other.mean_temp) / 3) ** 2
                    + ((own.mean_humidity - other.mean_humidity) / 4) ** 2
                    + ((own.mean_co2 - other.mean_co2) / 100) ** 2)) AS distance
    FROM profiles own JOIN profiles other ON own.part = other.part AND own.sensor_id <> other.sensor_id
    GROUP BY 1, 2
)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
       neighbor_id, distance
FROM pairs
QUALIFY neighbor_rank <= 5
