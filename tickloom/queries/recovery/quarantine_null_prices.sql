WITH archived AS (
    SELECT event_id, first(price_usd ORDER BY ingested_at, price_usd) AS archived_price
    FROM ({{archive_events}})
    WHERE price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT event_id, symbol, ingested_at, count(*) OVER (PARTITION BY event_id) AS rejected_rows,
       event_id IN (SELECT event_id FROM bronze_events WHERE price_usd IS NOT NULL)
           AS priced_in_bronze,
       archived_price
FROM bronze_events
LEFT JOIN archived USING (event_id)
WHERE price_usd IS NULL AND event_id NOT IN (SELECT event_id FROM silver_prices)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, symbol) = 1
