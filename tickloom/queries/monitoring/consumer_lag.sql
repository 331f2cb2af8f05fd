SELECT consumer_group, msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_unread) AS unread,
       min(appended_at) FILTER (is_unread) AS oldest_unread_at,
       count(*) FILTER (is_unread AND appended_at < TIMESTAMP '2026-03-08 23:30:00') AS overdue
FROM (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS is_unread
    FROM (
        SELECT msg_partition, msg_offset, appended_at,
               unnest((SELECT list(DISTINCT consumer_group) FROM consumer_offsets)) AS consumer_group
        FROM topic_messages
    )
    LEFT JOIN consumer_offsets USING (consumer_group, msg_partition)
)
GROUP BY ALL
