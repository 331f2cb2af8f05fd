SELECT * FROM ({{topic_events}}) AS m
WHERE NOT {{is_committed}} AND event_id NOT IN (SELECT event_id FROM bronze_events)
QUALIFY {{is_first_by_position}}
