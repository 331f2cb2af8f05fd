SELECT as_of, symbol, price_usd, change_24h_pct, ingested_at
FROM generate_series(
    TIMESTAMP '2026-03-05 01:00:00', TIMESTAMP '2026-03-09 00:00:00', INTERVAL 1 HOUR
) AS hours(as_of)
JOIN silver_prices ON ingested_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, symbol ORDER BY {{newest_first}}) = 1
