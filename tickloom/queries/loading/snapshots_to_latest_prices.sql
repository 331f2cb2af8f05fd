WITH bronze AS (
    SELECT * FROM ({{snapshot_quotes}})
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date_trunc('minute', polled_at)
        ORDER BY polled_at, price_usd NULLS LAST, change_24h_pct NULLS LAST
    ) = 1
)
SELECT symbol, price_usd, change_24h_pct, polled_at AS ingested_at,
       count(*) OVER (PARTITION BY symbol) AS silver_rows
FROM bronze
WHERE price_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC) = 1
