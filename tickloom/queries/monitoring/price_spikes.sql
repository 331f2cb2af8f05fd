SELECT *, lag(price_usd) OVER line AS previous_price, lead(price_usd) OVER line AS next_price,
       CASE WHEN price_usd > 1.2 * previous_price AND price_usd > 1.2 * next_price THEN 'up'
            WHEN previous_price > 1.2 * price_usd AND next_price > 1.2 * price_usd THEN 'down'
       END AS direction
FROM ({{price_points}})
WINDOW line AS (PARTITION BY symbol ORDER BY ingested_at)
QUALIFY direction IS NOT NULL
