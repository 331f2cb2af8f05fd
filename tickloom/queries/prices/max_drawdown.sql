WITH points AS ({{price_points}}),
troughs AS (
    SELECT symbol, ingested_at AS trough_at, price_usd AS trough_price, peak_price,
           price_usd / peak_price AS remaining_ratio
    FROM (
        SELECT *, max(price_usd) OVER (PARTITION BY symbol ORDER BY ingested_at) AS peak_price
        FROM points
    )
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY remaining_ratio, ingested_at) = 1
)
SELECT t.symbol, min(ingested_at) AS peak_at, peak_price, trough_at, trough_price, remaining_ratio
FROM troughs AS t JOIN points AS p ON p.symbol = t.symbol AND p.price_usd = t.peak_price
GROUP BY ALL
