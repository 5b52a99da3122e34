SELECT * REPLACE (date_trunc('millisecond', timestamp) AS timestamp,
                  date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp)
FROM readings
