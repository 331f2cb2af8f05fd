WITH texts AS (
    SELECT {{event_columns}}, loaded_at, raw_payload AS text FROM bronze_events
    UNION ALL
    SELECT {{event_columns}}, TIMESTAMP '2026-03-09 00:30:00', text
    FROM ({{topic_events}})
    WHERE event_id NOT IN (SELECT event_id FROM bronze_events)
    QUALIFY {{is_first_by_position}}
)
SELECT {{event_columns}}, loaded_at,
       CASE WHEN json_type(doc) = 'OBJECT' THEN len(json_keys(doc))::INTEGER END AS payload_fields
FROM ({{json_documents}})
