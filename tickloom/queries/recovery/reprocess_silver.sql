SELECT {{event_columns}} FROM ({{payload_events}})
WHERE price_usd IS NOT NULL
QUALIFY {{is_first_by_values}}
