SELECT symbol, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM (SELECT try(decode(msg_key)) AS symbol FROM topic_messages)
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY messages * 100 >= total_messages
