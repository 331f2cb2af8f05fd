SELECT if(appended_at < TIMESTAMP '2026-03-08 12:00:00', 1, 2) AS run_no, msg_partition,
       count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
