WITH texts AS (SELECT object_key, strlen(line) AS value_bytes, line AS text FROM archive_lines)
{{valid_events}}
