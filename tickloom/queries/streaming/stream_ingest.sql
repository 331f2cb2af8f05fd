SELECT {{event_columns}}
FROM ({{topic_events}})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, msg_partition, msg_offset) = 1
    AND price_usd IS NOT NULL
    AND ingested_at >= time_bucket(INTERVAL 5 MINUTE, appended_at) - INTERVAL 55 MINUTE
