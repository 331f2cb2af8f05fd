WITH texts AS ({{topic_texts}})
SELECT msg_partition, msg_offset, reason, value_bytes
FROM ({{judged_texts}})
WHERE reason IS NOT NULL
