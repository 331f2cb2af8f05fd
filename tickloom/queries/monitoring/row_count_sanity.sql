WITH hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR
    )) AS hour_start
    FROM silver_prices
),
counts AS (
    SELECT hour_start, count(DISTINCT event_id) AS events
    FROM hours LEFT JOIN silver_prices ON date_trunc('hour', ingested_at) = hour_start
    GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER earlier = 6 THEN median(events) OVER earlier END AS baseline,
       CASE WHEN baseline IS NULL THEN 'unknown' WHEN events < baseline / 2 THEN 'low'
            WHEN events > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM counts
WINDOW earlier AS (ORDER BY hour_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
