-- Text rows with a reading's five columns typed, and the time as it was sent.
SELECT * EXCLUDE (part) REPLACE (
           CASE WHEN regexp_full_match(sensor_id, '\s*[+-]?\d+\s*')
                THEN TRY_CAST(sensor_id AS INTEGER) END AS sensor_id,
           TRY_CAST(part.local AS TIMESTAMP)
               - to_minutes(coalesce(TRY_CAST(part.sign || part.hours AS INTEGER) * 60, 0)
                            + coalesce(TRY_CAST(part.sign || part.minutes AS INTEGER), 0)) AS timestamp,
           TRY_CAST(temperature AS DOUBLE) AS temperature,
           TRY_CAST(humidity AS DOUBLE) AS humidity,
           CASE WHEN regexp_full_match(co2, '\s*[+-]?\d+\s*') THEN TRY_CAST(co2 AS INTEGER) END AS co2)
FROM (SELECT *, timestamp AS sent,
             regexp_extract(
                 timestamp,
                 '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)\d*(?:Z|([+-])(\d\d):?(\d\d)?)?\s*$',
                 ['local', 'sign', 'hours', 'minutes']) AS part
      FROM $source)
