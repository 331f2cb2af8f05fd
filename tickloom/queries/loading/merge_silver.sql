SELECT {{event_columns}}, false AS inserted FROM silver_prices
UNION ALL
SELECT {{event_columns}}, true FROM bronze_events
WHERE price_usd IS NOT NULL AND ingested_at >= TIMESTAMP '2026-03-08 23:30:00'
  AND event_id NOT IN (SELECT event_id FROM silver_prices)
QUALIFY {{is_first_by_values}}
