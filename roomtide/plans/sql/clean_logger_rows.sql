WITH completed AS (FROM {{complete_columns}}), typed AS (FROM {{typed_fields of completed}})
SELECT * EXCLUDE (sent, reasons) FROM {{judged_readings of typed}}
