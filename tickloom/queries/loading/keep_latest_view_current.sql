WITH backfilled AS (
    SELECT {{event_columns}} FROM silver_prices
    UNION ALL
    SELECT {{event_columns}} FROM bronze_events
    WHERE price_usd IS NOT NULL AND event_id NOT IN (SELECT event_id FROM silver_prices)
    QUALIFY {{is_first_by_values}}
),
stages AS (
    SELECT 1 AS stage, {{event_columns}} FROM silver_prices WHERE ingested_at < DATE '2026-03-08'
    UNION ALL SELECT 2, {{event_columns}} FROM silver_prices
    UNION ALL SELECT 3, * FROM backfilled
    UNION ALL SELECT 4, * FROM backfilled QUALIFY {{is_first_by_values}}
)
SELECT stage, symbol, price_usd, change_24h_pct, ingested_at,
       count(*) OVER (PARTITION BY stage, symbol) AS silver_rows
FROM stages
QUALIFY row_number() OVER (PARTITION BY stage, symbol ORDER BY {{newest_first}}) = 1
