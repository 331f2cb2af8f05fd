SELECT symbol, price_usd, change_24h_pct, ingested_at
FROM ({{topic_events}})
WHERE price_usd IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY ingested_at DESC, event_id DESC, msg_partition DESC, msg_offset DESC
) = 1
