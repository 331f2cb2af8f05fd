SELECT symbol AS msg_key, event_id, symbol, price_usd, change_24h_pct, source_updated_at,
       replace(strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS ingested_at
FROM ({{snapshot_quotes}})
