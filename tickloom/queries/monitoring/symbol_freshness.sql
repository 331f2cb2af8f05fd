WITH watched AS (SELECT symbol, count(*) AS n FROM ({{watchlists}}) GROUP BY ALL),
seen AS (
    SELECT symbol, max(ingested_at) AS last_ingested_at,
           count(DISTINCT event_id) FILTER (ingested_at >= TIMESTAMP '2026-03-08 23:30:00') AS recent
    FROM silver_prices GROUP BY ALL
)
SELECT symbol, coalesce(n, 0) AS producers, last_ingested_at, coalesce(recent, 0) AS recent_events,
       CASE WHEN recent IS NULL THEN 'never' WHEN recent > 0 THEN 'fresh' ELSE 'stale' END AS status
FROM watched FULL JOIN seen USING (symbol)
