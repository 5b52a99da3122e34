WITH kept AS (FROM {{best_copies of readings}}) FROM {{measured_values of kept}}
