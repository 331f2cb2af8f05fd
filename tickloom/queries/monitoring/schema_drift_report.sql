WITH texts AS (SELECT ingested_at, raw_payload AS text FROM bronze_events),
objects AS (
    SELECT 'api' AS found_in, polled_at AS seen_at, quote::VARCHAR AS doc FROM ({{snapshot_quotes}})
    UNION ALL
    SELECT 'bronze', ingested_at, doc FROM ({{json_documents}})
),
fields AS (
    SELECT found_in, seen_at, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM objects WHERE json_type(doc) = 'OBJECT'
)
SELECT found_in, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM fields
GROUP BY ALL
