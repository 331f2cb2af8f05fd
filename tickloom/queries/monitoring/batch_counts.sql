WITH consumed AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, appended_at) AS run_start, count(*) AS consumed
    FROM topic_messages GROUP BY ALL
),
events AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, appended_at) AS run_start, event_id FROM ({{topic_events}})
),
offered AS (SELECT run_start, count(*) AS n FROM events GROUP BY ALL),
inserted AS (
    SELECT run_start, count(*) AS n
    FROM (
        SELECT min(run_start) AS run_start FROM events
        WHERE event_id NOT IN (SELECT event_id FROM bronze_events)
        GROUP BY event_id
    )
    GROUP BY ALL
)
SELECT run_start, consumed, consumed - coalesce(o.n, 0) AS rejected, coalesce(o.n, 0) AS offered,
       coalesce(i.n, 0) AS inserted, coalesce(o.n, 0) - coalesce(i.n, 0) AS skipped
FROM consumed
LEFT JOIN offered AS o USING (run_start)
LEFT JOIN inserted AS i USING (run_start)
