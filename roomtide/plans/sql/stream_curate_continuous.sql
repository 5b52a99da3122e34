WITH accepted AS (
    FROM {{cleaned_arrivals}}
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY coalesce(timestamp > max(timestamp) OVER (
        PARTITION BY sensor_id ORDER BY arrived_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
FROM {{curated_rows of accepted}}
