WITH points AS ({{price_points}})
SELECT p.*,
       CASE WHEN b.ingested_at >= p.ingested_at - INTERVAL 5 MINUTE THEN b.ingested_at END AS base_at,
       CASE WHEN base_at IS NOT NULL THEN b.price_usd END AS base_price,
       p.price_usd / base_price AS price_in_base
FROM (SELECT * FROM points WHERE symbol != 'quorvath') AS p
ASOF LEFT JOIN (SELECT * FROM points WHERE symbol = 'quorvath') AS b
  ON b.ingested_at <= p.ingested_at
