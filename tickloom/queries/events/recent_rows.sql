SELECT {{event_columns}} FROM bronze_events WHERE ingested_at >= TIMESTAMP '2026-03-08 23:30:00'
