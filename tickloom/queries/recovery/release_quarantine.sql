WITH held AS (
    SELECT DISTINCT event_id FROM bronze_events
    WHERE price_usd IS NULL AND event_id NOT IN (SELECT event_id FROM silver_prices)
),
found AS (
    SELECT {{event_columns}} FROM ({{archive_events}})
    WHERE price_usd IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at, price_usd, symbol, change_24h_pct NULLS LAST,
                 source_updated_at NULLS LAST
    ) = 1
)
SELECT {{event_columns}}, price_usd IS NOT NULL AS released
FROM held LEFT JOIN found USING (event_id)
