WITH texts AS (SELECT producer_id, polled_at, body AS text FROM api_snapshots)
SELECT producer_id, polled_at, strlen(text) AS body_bytes,
       CASE WHEN json_type(doc) = 'OBJECT' THEN len(json_keys(doc))::INTEGER END AS symbols
FROM ({{json_documents}})
