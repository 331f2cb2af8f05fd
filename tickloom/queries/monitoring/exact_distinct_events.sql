-- The true counts that approx_distinct_events estimates.
SELECT 'hour' AS grain, date_trunc('hour', ingested_at) AS period_start, count(*) AS row_count,
       count(DISTINCT event_id) AS events, count(DISTINCT symbol) AS symbols
FROM bronze_events GROUP BY ALL
UNION ALL
SELECT 'day', ingested_at::DATE, count(*), count(DISTINCT event_id), count(DISTINCT symbol)
FROM bronze_events GROUP BY ALL
UNION ALL
SELECT 'all', min(ingested_at)::DATE, count(*), count(DISTINCT event_id), count(DISTINCT symbol)
FROM bronze_events
