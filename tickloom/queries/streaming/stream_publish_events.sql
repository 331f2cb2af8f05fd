SELECT symbol, date_trunc('hour', polled_at) AS hour_start, count(*) AS messages,
       count(DISTINCT date_trunc('minute', polled_at)) AS events,
       count(*) FILTER (price_usd IS NULL) AS null_prices, max(polled_at) AS last_ingested_at
FROM ({{snapshot_quotes}})
GROUP BY ALL
