SELECT symbol, ingested_at, max(price_usd) AS price_usd FROM ({{priced_rows}}) GROUP BY ALL
