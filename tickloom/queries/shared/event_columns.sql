event_id, symbol, price_usd, change_24h_pct, source_updated_at, ingested_at
