WITH texts AS (SELECT event_id, symbol, ingested_at, raw_payload AS text FROM bronze_events)
SELECT event_id, symbol, ingested_at,
       CASE WHEN json_type(doc, '$.volume_24h_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.volume_24h_usd')::DOUBLE END AS volume_24h_usd,
       CASE WHEN json_type(doc, '$.origin.site') = 'VARCHAR'
            THEN doc ->> '$.origin.site' END AS origin_site,
       CASE WHEN json_type(doc, '$.origin.attempt') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.origin.attempt' AS BIGINT) END AS origin_attempt,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY'
            THEN json_array_length(doc, '$.tags')::INTEGER END AS tag_count,
       CASE WHEN json_type(doc, '$.note') = 'VARCHAR'
            THEN length(doc ->> '$.note')::INTEGER END AS note_length
FROM ({{json_documents}})
WHERE volume_24h_usd IS NOT NULL OR origin_site IS NOT NULL OR origin_attempt IS NOT NULL
   OR tag_count IS NOT NULL OR note_length IS NOT NULL
