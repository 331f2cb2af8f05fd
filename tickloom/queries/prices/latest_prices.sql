SELECT symbol, price_usd, change_24h_pct, ingested_at
FROM silver_prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {{newest_first}}) = 1
