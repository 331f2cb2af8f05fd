SELECT *,
       CASE WHEN lower(event_id) = expected_id THEN 'case' ELSE 'foreign' END AS problem,
       expected_id IN (SELECT event_id FROM bronze_events) AS doubled
FROM (
    SELECT DISTINCT event_id, symbol, ingested_at,
           left(sha256(symbol || ':' || strftime(ingested_at, '%Y-%m-%dT%H:%M')), 24) AS expected_id
    FROM bronze_events
)
WHERE event_id != expected_id
