SELECT msg_partition, msg_offset, {{event_columns}},
       (len(json_keys(doc)) - len(list_intersect(json_keys(doc), [
           'event_id', 'symbol', 'price_usd', 'change_24h_pct', 'source_updated_at', 'ingested_at'
       ])))::INTEGER AS unknown_fields
FROM ({{topic_events}})
