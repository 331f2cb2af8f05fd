SELECT {{event_columns}},
       time_bucket(INTERVAL 5 MINUTE, appended_at) + INTERVAL 5 MINUTE AS loaded_at
FROM ({{topic_events}}) AS m
WHERE NOT {{is_committed}} AND event_id NOT IN (SELECT event_id FROM bronze_events)
QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY event_id)
