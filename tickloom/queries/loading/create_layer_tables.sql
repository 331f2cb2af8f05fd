SELECT layer, ingested_at::DATE AS ingest_date, count(*) AS row_count,
       count(DISTINCT event_id) AS events, count(DISTINCT symbol) AS symbols,
       count(price_usd) AS priced_rows, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM (
    SELECT 'bronze' AS layer, {{event_columns}} FROM bronze_events
    UNION ALL
    SELECT 'silver', {{event_columns}} FROM silver_prices
)
GROUP BY ALL
