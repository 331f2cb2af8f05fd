SELECT {{event_columns}}, msg_partition, msg_offset
FROM ({{topic_events}}) AS m
WHERE {{is_committed}} AND event_id NOT IN (SELECT event_id FROM bronze_events)
QUALIFY {{is_first_by_position}}
