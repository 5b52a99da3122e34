WITH batched AS (
    SELECT * REPLACE ({id: sensor_id, batch: time_bucket(INTERVAL 6 HOURS, arrived_at)} AS sensor_id)
    FROM {{cleaned_arrivals}}
)
SELECT sensor_id.batch AS batch_start, * REPLACE (sensor_id.id AS sensor_id) FROM {{curated_rows of batched}}
