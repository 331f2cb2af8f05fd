SELECT *, octet_length(msg_value) AS value_bytes, try(decode(msg_value)) AS text
FROM topic_messages
