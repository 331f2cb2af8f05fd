SELECT event_id,
       CASE WHEN bool_or(on_time AND price_usd IS NOT NULL) THEN 'promoted'
            WHEN bool_or(on_time) THEN 'null_price' ELSE 'late' END AS outcome,
       count(*) FILTER (NOT on_time) AS late_rows, (outcome = 'promoted')::BIGINT AS silver_rows
FROM (
    SELECT *,
           ingested_at >= coalesce(loaded_at, TIMESTAMP '2026-03-09 00:30:00') - INTERVAL 1 HOUR
               AS on_time
    FROM bronze_events
)
GROUP BY event_id
