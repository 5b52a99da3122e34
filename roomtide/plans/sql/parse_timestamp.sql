SELECT message_id, sent, timestamp FROM {{judged_messages}}
