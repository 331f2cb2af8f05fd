row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, msg_partition, msg_offset) = 1
