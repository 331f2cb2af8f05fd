-- The rows of `texts` that hold an event, with its six values.
SELECT *,
       doc ->> '$.event_id' AS event_id,
       doc ->> '$.symbol' AS symbol,
       try_cast(doc ->> '$.price_usd' AS DOUBLE) AS price_usd,
       try_cast(doc ->> '$.change_24h_pct' AS DOUBLE) AS change_24h_pct,
       make_timestamp(nullif(try_cast(doc ->> '$.source_updated_at' AS BIGINT), 0) * 1000000)
           AS source_updated_at,
       clock_time AS ingested_at
FROM ({{judged_texts}})
WHERE reason IS NULL
