WITH RECURSIVE profiles AS (FROM {{climate_profiles}}), links AS MATERIALIZED (
    SELECT own.sensor_id AS member, other.sensor_id AS linked
    FROM profiles own JOIN profiles other USING (part)
    GROUP BY 1, 2
    HAVING bool_and(abs(own.mean_temp - other.mean_temp) < 1
                    AND abs(own.mean_humidity - other.mean_humidity) < 1.5
                    AND abs(own.mean_co2 - other.mean_co2) < 40)
), reached AS (
    SELECT member AS sensor_id, linked AS member FROM links
    UNION
    SELECT sensor_id, linked FROM reached JOIN links USING (member)
)
SELECT sensor_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY sensor_id
