WITH texts AS (SELECT producer_id, polled_at, body AS text FROM api_snapshots)
SELECT producer_id, polled_at, doc FROM ({{json_documents}}) WHERE json_type(doc) = 'OBJECT'
