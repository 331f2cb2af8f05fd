SELECT producer_id, polled_at, symbol, price_usd, change_24h_pct, source_updated_at, event_id
FROM ({{snapshot_quotes}})
