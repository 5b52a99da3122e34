SELECT message_id, dlq_reason FROM {{judged_messages}}
