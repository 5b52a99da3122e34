WITH decoded AS (FROM {{decode_typed}}) FROM {{curated_rows of decoded}}
