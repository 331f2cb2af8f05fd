SELECT r.event_id, r.symbol, r.ingested_at, r.change_24h_pct AS reported_pct,
       b.ingested_at AS baseline_at, b.price_usd AS baseline_price,
       100 * (r.price_usd / b.price_usd - 1) AS computed_pct,
       abs(reported_pct - computed_pct) > 2 AS disagrees
FROM ({{priced_rows}}) AS r
ASOF JOIN ({{price_points}}) AS b
  ON b.symbol = r.symbol AND b.ingested_at <= r.ingested_at - INTERVAL 24 HOUR
WHERE isfinite(r.change_24h_pct) AND b.ingested_at >= r.ingested_at - INTERVAL 25 HOUR
