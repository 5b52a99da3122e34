WITH decoded AS (FROM {{decode_raw}}), typed AS (FROM {{typed_fields of decoded}})
FROM {{judged_readings of typed}}
