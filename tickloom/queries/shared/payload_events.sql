WITH texts AS (
    SELECT stored, strlen(raw_payload) AS value_bytes, raw_payload AS text
    FROM bronze_events AS stored
)
{{valid_events}}
