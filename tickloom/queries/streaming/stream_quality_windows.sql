WITH memberships AS (
    SELECT event_id, price_usd,
           time_bucket(INTERVAL 5 MINUTE, m.appended_at) - unnest(range(12)) * INTERVAL 5 MINUTE
               AS window_start
    FROM topic_messages AS m LEFT JOIN ({{topic_events}}) USING (msg_partition, msg_offset)
)
SELECT window_start, count(*) AS messages, count(*) - count(event_id) AS invalid_count,
       count(event_id) - count(price_usd) AS null_price_count,
       count(*) FILTER (price_usd <= 0) AS non_positive_price_count,
       null_price_count = 0 AND non_positive_price_count = 0 AND count(event_id) > 0 AS passed
FROM memberships
GROUP BY window_start
