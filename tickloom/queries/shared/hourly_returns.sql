WITH closes AS (
    SELECT symbol, date_trunc('hour', ingested_at) AS hour_start,
           first(price_usd ORDER BY ingested_at DESC, price_usd DESC) AS close_price
    FROM ({{priced_rows}})
    GROUP BY ALL
)
SELECT c.*, ln(c.close_price / b.close_price) AS log_return
FROM closes AS c
JOIN closes AS b ON b.symbol = c.symbol AND b.hour_start = c.hour_start - INTERVAL 1 HOUR
