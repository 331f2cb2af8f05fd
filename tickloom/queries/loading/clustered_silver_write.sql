SELECT ingested_at::DATE AS ingest_date, {{event_columns}} FROM silver_prices
