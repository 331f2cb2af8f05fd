WITH texts AS ({{topic_texts}})
{{valid_events}}
