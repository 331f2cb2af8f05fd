row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at, symbol, price_usd NULLS LAST, change_24h_pct NULLS LAST,
             source_updated_at NULLS LAST
) = 1
