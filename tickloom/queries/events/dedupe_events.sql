SELECT {{event_columns}}, msg_partition, msg_offset,
       count(*) OVER (PARTITION BY event_id) AS copies,
       count(DISTINCT price_usd) OVER (PARTITION BY event_id) AS distinct_prices
FROM ({{topic_events}})
QUALIFY {{is_first_by_position}}
