SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS message_share
FROM (SELECT date_trunc('hour', kafka_timestamp) AS hour_start,
             coalesce(dlq_reason, 'valid') AS outcome, count(*) AS messages
      FROM {{judged_messages}}
      GROUP BY ALL)
