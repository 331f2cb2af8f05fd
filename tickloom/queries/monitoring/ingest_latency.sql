WITH delays AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start,
           unnest(['quote_to_poll', 'poll_to_load']) AS stage,
           unnest([epoch_us(ingested_at) - epoch_us(source_updated_at),
                   epoch_us(loaded_at) - epoch_us(ingested_at)]) AS delay
    FROM bronze_events
)
SELECT hour_start, stage, n AS delays, sorted[(50 * n + 99) // 100] AS p50_us,
       sorted[(95 * n + 99) // 100] AS p95_us, sorted[(99 * n + 99) // 100] AS p99_us,
       sorted[n] AS max_us
FROM (
    SELECT hour_start, stage, count(*) AS n, list(delay ORDER BY delay) AS sorted
    FROM delays WHERE delay IS NOT NULL GROUP BY ALL
)
