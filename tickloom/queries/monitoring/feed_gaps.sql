WITH gaps AS (
    SELECT symbol, lag(ingested_at) OVER (PARTITION BY symbol ORDER BY ingested_at) AS gap_start,
           ingested_at AS gap_end
    FROM silver_prices
    QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
)
SELECT g.*, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       count(DISTINCT event_id) AS fillable_events
FROM gaps AS g
LEFT JOIN (SELECT * FROM bronze_events WHERE price_usd IS NOT NULL) AS b
  ON b.symbol = g.symbol AND ingested_at > gap_start AND ingested_at < gap_end
GROUP BY ALL
