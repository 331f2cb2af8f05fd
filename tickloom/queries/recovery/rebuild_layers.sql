SELECT {{event_columns}}, price_usd IS NOT NULL AS in_silver
FROM (
    SELECT {{event_columns}}, text FROM ({{topic_events}})
    UNION ALL
    SELECT {{event_columns}}, text FROM ({{archive_events}})
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, text) = 1
