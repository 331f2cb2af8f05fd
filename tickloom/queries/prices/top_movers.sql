WITH closes AS (
    SELECT *, ingested_at::DATE AS ingest_date, if(change_24h_pct > 0, 'gainer', 'loser') AS side
    FROM ({{priced_rows}})
    WHERE isfinite(change_24h_pct)
    QUALIFY row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY {{newest_first}}) = 1
)
SELECT ingest_date, side,
       (row_number() OVER (
           PARTITION BY ingest_date, side ORDER BY abs(change_24h_pct) DESC, symbol
       ))::INTEGER AS place,
       symbol, price_usd, change_24h_pct
FROM closes
WHERE change_24h_pct != 0
QUALIFY place <= 10
