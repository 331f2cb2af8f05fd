WITH sightings AS (
    SELECT 'topic' AS place, event_id, ingested_at FROM ({{topic_events}})
    UNION ALL SELECT 'archive', event_id, ingested_at FROM ({{archive_events}})
    UNION ALL SELECT 'bronze', event_id, ingested_at FROM bronze_events
    UNION ALL SELECT 'silver', event_id, ingested_at FROM silver_prices
)
SELECT *, count(*) AS events
FROM (
    SELECT min(ingested_at)::DATE AS ingest_date,
           bool_or(place = 'topic') AS in_topic, bool_or(place = 'archive') AS in_archive,
           bool_or(place = 'bronze') AS in_bronze, bool_or(place = 'silver') AS in_silver
    FROM sightings GROUP BY event_id
)
GROUP BY ALL
