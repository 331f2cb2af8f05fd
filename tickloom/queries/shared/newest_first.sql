ingested_at DESC, event_id DESC, price_usd DESC, change_24h_pct DESC NULLS LAST
