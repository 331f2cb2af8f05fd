SELECT {{event_columns}},
       CASE WHEN event_id IS NULL THEN 'event_id' WHEN symbol IS NULL THEN 'symbol'
            WHEN price_usd IS NULL THEN 'price_usd' WHEN ingested_at IS NULL THEN 'ingested_at'
       END AS missing_column
FROM bronze_events
WHERE missing_column IS NOT NULL
