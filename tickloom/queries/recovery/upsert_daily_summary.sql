SELECT symbol, ingested_at::DATE AS ingest_date, count(*) AS row_count,
       min(price_usd) AS low_price, max(price_usd) AS high_price, avg(price_usd) AS mean_price,
       max(ingested_at) AS close_at,
       first(price_usd ORDER BY ingested_at DESC, price_usd DESC) AS close_price,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT symbol, ingested_at, price_usd, false AS late FROM silver_prices
    UNION ALL
    SELECT symbol, ingested_at, price_usd, true FROM bronze_events
    WHERE event_id NOT IN (SELECT event_id FROM silver_prices)
)
WHERE isfinite(price_usd) AND price_usd > 0
GROUP BY ALL
