WITH added AS (SELECT {{event_columns}} FROM ({{unread_new_events}})),
bronze AS (SELECT {{event_columns}} FROM bronze_events UNION ALL SELECT * FROM added)
SELECT 'bronze' AS layer, * FROM added
UNION ALL
SELECT 'silver', * FROM bronze
WHERE price_usd IS NOT NULL AND ingested_at >= TIMESTAMP '2026-03-08 23:30:00'
  AND event_id NOT IN (SELECT event_id FROM silver_prices)
QUALIFY {{is_first_by_values}}
