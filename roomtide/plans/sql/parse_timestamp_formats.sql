SELECT message_id, sent,
       CASE WHEN regexp_full_match(sent, '.{10}T\d\d:\d\d:\d\d(\.\d{1,6})?') THEN timestamp END AS timestamp
FROM {{judged_messages}}
