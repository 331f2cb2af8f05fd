WITH sent AS (
    SELECT event_id, min(appended_at) AS first_appended_at FROM ({{topic_events}}) GROUP BY ALL
),
loads AS (SELECT event_id, min(loaded_at) AS first_loaded_at FROM bronze_events GROUP BY ALL)
SELECT event_id, first_appended_at, first_loaded_at,
       CASE WHEN loads.event_id IS NULL THEN 'missing' WHEN first_loaded_at IS NULL THEN 'unknown'
            WHEN first_loaded_at > first_appended_at + INTERVAL 10 MINUTE THEN 'slow'
            ELSE 'on_time' END AS status
FROM sent LEFT JOIN loads USING (event_id)
