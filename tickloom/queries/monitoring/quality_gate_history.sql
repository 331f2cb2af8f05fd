SELECT run_at,
       count(event_id) FILTER (price_usd IS NULL) AS null_price_count,
       count(event_id) FILTER (price_usd <= 0) AS non_positive_price_count,
       count(event_id) AS total_recent_rows,
       null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows > 0 AS passed
FROM generate_series(
    TIMESTAMP '2026-03-05 00:00:00', TIMESTAMP '2026-03-09 00:30:00', INTERVAL 5 MINUTE
) AS runs(run_at)
LEFT JOIN bronze_events
  ON coalesce(loaded_at, ingested_at) <= run_at AND ingested_at >= run_at - INTERVAL 1 HOUR
GROUP BY run_at
