WITH texts AS (
    SELECT event_id, symbol, ingested_at, loaded_at, raw_payload AS text FROM bronze_events
),
sources AS (
    SELECT *, try_cast(doc ->> '$.volume_24h_usd' AS DOUBLE) AS volume FROM ({{json_documents}})
    WHERE json_type(doc, '$.volume_24h_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
volumes AS (
    SELECT event_id, symbol, ingested_at,
           first(volume ORDER BY loaded_at NULLS LAST, volume) AS volume_24h_usd
    FROM sources GROUP BY ALL
)
SELECT {{event_columns}}, volume_24h_usd
FROM silver_prices LEFT JOIN volumes USING (event_id, symbol, ingested_at)
