SELECT count(*) FILTER (price_usd IS NULL) AS null_price_count,
       count(*) FILTER (price_usd <= 0) AS non_positive_price_count,
       count(*) AS total_recent_rows
FROM silver_prices
WHERE ingested_at >= TIMESTAMP '2026-03-08 23:30:00'
