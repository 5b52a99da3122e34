WITH candidates AS (
    SELECT alert_reason, unnest(generate_series(lowest, highest, step))::INT AS limit_value
    FROM (VALUES ('temperature too high', 23, 29, 1), ('temperature too low', 14, 20, 1),
                 ('co2 level too high', 750, 2250, 250), ('humidity too low', 25, 55, 5),
                 ('humidity too high', 45, 75, 5)) ranges(alert_reason, lowest, highest, step)
)
SELECT candidates.*, count(sensor_id) AS alerts, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT sensor_id || ' ' || date_trunc('hour', timestamp)) AS sensor_hours
FROM candidates
LEFT JOIN {{rule_checks of readings}} checks
    ON checks.alert_reason = candidates.alert_reason
    AND if(checks.alert_reason LIKE '%high', checked > limit_value, checked < limit_value)
GROUP BY ALL
