SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ingested_at) AS window_start, count(*) AS row_count,
       first(price_usd ORDER BY ingested_at, price_usd DESC) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       first(price_usd ORDER BY ingested_at DESC, price_usd DESC) AS close_price
FROM ({{priced_rows}})
GROUP BY ALL
