SELECT 'topic' AS read_from, {{event_columns}} FROM ({{topic_events}})
UNION ALL
SELECT 'archive', {{event_columns}} FROM ({{archive_events}})
