SELECT {{event_columns}}, count(*) OVER (PARTITION BY event_id) - 1 AS removed_rows
FROM silver_prices
QUALIFY {{is_first_by_values}}
