SELECT layer, event_id, count(*) AS row_count,
       count(DISTINCT (symbol, price_usd, change_24h_pct, source_updated_at, ingested_at)) AS versions,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM (
    SELECT 'bronze' AS layer, {{event_columns}} FROM bronze_events
    UNION ALL
    SELECT 'silver', {{event_columns}} FROM silver_prices
)
GROUP BY ALL
HAVING count(*) > 1
