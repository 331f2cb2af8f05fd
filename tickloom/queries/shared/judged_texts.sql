-- The rows of `texts` with the `reason` why they hold no event, or null.
SELECT *,
       CASE WHEN coalesce(value_bytes, 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN list_contains(required_types, 'NULL') THEN 'missing_required'
            WHEN required_types != ['VARCHAR', 'VARCHAR', 'VARCHAR']
              OR json_type(doc, '$.price_usd') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR json_type(doc, '$.change_24h_pct') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR json_type(doc, '$.source_updated_at') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              THEN 'wrong_type'
            WHEN clock_time IS NULL THEN 'bad_timestamp' END AS reason
FROM (
    SELECT *,
           [coalesce(json_type(doc, '$.event_id'), 'NULL'),
            coalesce(json_type(doc, '$.symbol'), 'NULL'),
            coalesce(json_type(doc, '$.ingested_at'), 'NULL')] AS required_types,
           try_cast(regexp_extract(
               doc ->> '$.ingested_at',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$',
               1) AS TIMESTAMP) AS clock_time
    FROM ({{json_documents}})
)
