SELECT *,
       left(sha256(symbol || ':' || strftime(polled_at, '%Y-%m-%dT%H:%M')), 24) AS event_id,
       CASE WHEN json_type(quote, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (quote ->> '$.usd')::DOUBLE END AS price_usd,
       CASE WHEN json_type(quote, '$.usd_24h_change') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (quote ->> '$.usd_24h_change')::DOUBLE END AS change_24h_pct,
       CASE WHEN json_type(quote, '$.last_updated_at') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(quote ->> '$.last_updated_at' AS BIGINT) END AS source_updated_at
FROM (
    SELECT producer_id, polled_at,
           unnest(json_keys(doc)) AS symbol, unnest(json_extract(doc, '$.*')) AS quote
    FROM ({{snapshot_objects}})
)
