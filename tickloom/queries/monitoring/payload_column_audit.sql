WITH totals AS (SELECT ingested_at::DATE AS ingest_date, count(*) AS n FROM bronze_events GROUP BY ALL),
fields AS (
    SELECT *, unnest([
        'event_id', 'symbol', 'price_usd', 'change_24h_pct', 'source_updated_at', 'ingested_at'
    ]) AS field
    FROM totals
),
findings AS (
    SELECT stored.ingested_at::DATE AS ingest_date, unnest([
        {field: 'event_id', differs: stored.event_id != event_id, missing: false},
        {field: 'symbol', differs: stored.symbol != symbol, missing: false},
        {field: 'price_usd', differs: stored.price_usd IS DISTINCT FROM price_usd,
         missing: stored.price_usd IS NULL},
        {field: 'change_24h_pct', differs: stored.change_24h_pct IS DISTINCT FROM change_24h_pct,
         missing: stored.change_24h_pct IS NULL},
        {field: 'source_updated_at',
         differs: stored.source_updated_at IS DISTINCT FROM source_updated_at,
         missing: stored.source_updated_at IS NULL},
        {field: 'ingested_at', differs: stored.ingested_at != ingested_at, missing: false}
    ], recursive := true)
    FROM ({{payload_events}})
)
SELECT ingest_date, field, count(differs) AS compared, any_value(n) - count(differs) AS unreadable,
       count(*) FILTER (differs) AS mismatches,
       count(*) FILTER (differs AND missing) AS missing_in_column
FROM fields
LEFT JOIN findings USING (ingest_date, field)
GROUP BY ALL
