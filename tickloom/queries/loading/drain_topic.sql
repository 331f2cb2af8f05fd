SELECT msg_partition, msg_offset, appended_at, value_bytes, text AS value_text
FROM ({{topic_texts}}) AS m
WHERE NOT {{is_committed}}
