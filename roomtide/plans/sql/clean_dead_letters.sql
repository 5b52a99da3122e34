SELECT * EXCLUDE (sent, reasons) FROM {{judged_messages}} WHERE dlq_reason IS NOT NULL
