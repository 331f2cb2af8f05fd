SELECT {{event_columns}}, TIMESTAMP '2026-03-09 00:30:00' AS loaded_at, object_key
FROM ({{archive_events}})
WHERE event_id NOT IN (SELECT event_id FROM bronze_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, text, object_key) = 1
