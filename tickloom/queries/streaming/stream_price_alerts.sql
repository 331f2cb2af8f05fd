WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingested_at) AS n FROM ({{price_points}})
),
walk AS (
    SELECT symbol, ingested_at, price_usd, n, price_usd AS anchor_price, price_usd AS next_anchor
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.symbol, p.ingested_at, p.price_usd, p.n, w.next_anchor,
           if(p.price_usd >= 1.05 * w.next_anchor OR p.price_usd <= 0.95 * w.next_anchor,
              p.price_usd, w.next_anchor)
    FROM walk AS w JOIN numbered AS p ON p.symbol = w.symbol AND p.n = w.n + 1
)
SELECT symbol, ingested_at, row_number() OVER (PARTITION BY symbol ORDER BY n) AS alert_no,
       if(price_usd > anchor_price, 'up', 'down') AS direction, price_usd, anchor_price
FROM walk
WHERE next_anchor != anchor_price
