SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ingested_at, price_usd) AS point_no,
       ingested_at, price_usd
FROM silver_prices
WHERE ingested_at >= TIMESTAMP '2026-03-05 12:00:00' AND ingested_at < TIMESTAMP '2026-03-08 23:30:00'
