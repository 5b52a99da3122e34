-- Typed readings with all the checks that they fail, and the first of these.
SELECT *, reasons[1] AS dlq_reason
FROM (SELECT *, list_filter([
                 CASE WHEN sensor_id IS NULL THEN 'sensor_id_invalid' END,
                 CASE WHEN timestamp IS NULL THEN 'timestamp_invalid' END,
                 CASE WHEN temperature NOT BETWEEN -10 AND 50 THEN 'temperature_out_of_range' END,
                 CASE WHEN humidity NOT BETWEEN 0 AND 100 THEN 'humidity_out_of_range' END,
                 CASE WHEN co2 NOT BETWEEN 350 AND 5000 THEN 'co2_out_of_range' END
             ], lambda reason: reason IS NOT NULL) AS reasons
      FROM $source)
