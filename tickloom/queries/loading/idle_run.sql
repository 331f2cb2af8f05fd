-- The second run looks at a part of what the first one saw, so it has nothing left to promote.
WITH promoted AS (
    SELECT {{event_columns}} FROM bronze_events
    WHERE price_usd IS NOT NULL AND ingested_at >= TIMESTAMP '2026-03-08 23:30:00'
      AND event_id NOT IN (SELECT event_id FROM silver_prices)
    QUALIFY {{is_first_by_values}}
),
silver AS (SELECT {{event_columns}} FROM silver_prices UNION ALL SELECT * FROM promoted),
runs AS (
    SELECT TIMESTAMP '2026-03-09 00:30:00' AS as_of, count(*) AS promoted FROM promoted
    UNION ALL
    SELECT TIMESTAMP '2026-03-09 03:00:00', 0
),
counts AS (
    SELECT *,
           (SELECT count(*) FROM bronze_events
            WHERE ingested_at >= as_of - INTERVAL 1 HOUR AND price_usd IS NULL
              AND event_id NOT IN (SELECT event_id FROM silver)) AS null_price_count,
           (SELECT count(*) FROM silver
            WHERE ingested_at >= as_of - INTERVAL 1 HOUR AND price_usd <= 0)
               AS non_positive_price_count,
           (SELECT count(*) FROM silver WHERE ingested_at >= as_of - INTERVAL 1 HOUR)
               AS total_recent_rows
    FROM runs
)
SELECT *, null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows > 0 AS passed
FROM counts
