SELECT {{event_columns}}, TIMESTAMP '2026-03-09 00:30:00' AS loaded_at,
       greatest(
           (SELECT count(*) FROM silver_prices AS s WHERE s.event_id = added.event_id),
           (price_usd IS NOT NULL AND ingested_at >= TIMESTAMP '2026-03-08 23:32:00')::BIGINT
       ) AS silver_rows
FROM ({{unread_new_events}}) AS added
