SELECT symbol, source_updated_at, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(DISTINCT event_id) AS events,
       floor((epoch_us(last_seen) - epoch_us(source_updated_at)) / 1e6)::BIGINT AS age_seconds
FROM silver_prices
WHERE source_updated_at IS NOT NULL
GROUP BY symbol, source_updated_at
HAVING last_seen >= first_seen + INTERVAL 1 HOUR AND count(DISTINCT event_id) >= 3
