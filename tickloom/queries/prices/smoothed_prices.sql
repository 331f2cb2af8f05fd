WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER line AS n,
           pow(0.5, (epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER line) / 3600e6) AS w
    FROM ({{price_points}})
    WINDOW line AS (PARTITION BY symbol ORDER BY ingested_at)
),
smoothed AS (
    SELECT symbol, ingested_at, price_usd, n, price_usd AS smoothed_price FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.symbol, p.ingested_at, p.price_usd, p.n, w * s.smoothed_price + (1 - w) * p.price_usd
    FROM smoothed AS s JOIN numbered AS p ON p.symbol = s.symbol AND p.n = s.n + 1
)
SELECT symbol, ingested_at, price_usd, smoothed_price FROM smoothed
