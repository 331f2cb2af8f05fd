-- For a topic that fits in one micro-batch, so that an added event's earliest message wins.
SELECT event_id, false AS added, count(*) AS row_count, min(ingested_at) AS ingested_at
FROM bronze_events
GROUP BY event_id
UNION ALL
SELECT event_id, true, 1, min(ingested_at)
FROM ({{topic_events}})
WHERE event_id NOT IN (SELECT event_id FROM bronze_events)
GROUP BY event_id
