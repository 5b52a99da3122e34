WITH decoded AS (SELECT * EXCLUDE (message_id) FROM {{decode_typed}}) FROM {{raised_alerts of decoded}}
