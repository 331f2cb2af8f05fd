WITH retained AS (
    SELECT consumer_group, msg_partition, min(msg_offset) AS earliest, max(msg_offset) + 1 AS ending
    FROM topic_messages, (SELECT DISTINCT consumer_group FROM consumer_offsets)
    GROUP BY ALL
),
plans AS (
    SELECT consumer_group, msg_partition,
           CASE WHEN earliest IS NULL THEN 'gone' WHEN next_offset IS NULL THEN 'new'
                WHEN next_offset < earliest THEN 'expired' WHEN next_offset > ending THEN 'ahead'
                ELSE 'ok' END AS status,
           next_offset AS old_offset,
           CASE WHEN status = 'ok' THEN next_offset ELSE earliest END AS start_offset,
           ending
    FROM retained FULL JOIN consumer_offsets USING (consumer_group, msg_partition)
)
SELECT consumer_group, p.msg_partition, status, old_offset, start_offset,
       count(msg_offset) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       coalesce(ending, old_offset) AS next_offset
FROM plans AS p
LEFT JOIN topic_messages AS m ON m.msg_partition = p.msg_partition AND msg_offset >= start_offset
GROUP BY ALL
