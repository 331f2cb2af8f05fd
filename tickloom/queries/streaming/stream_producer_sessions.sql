WITH polls AS (
    SELECT producer_id, polled_at,
           to_seconds(5 * if(poll_interval_seconds > 0, poll_interval_seconds, 30)::BIGINT) AS patience,
           lag(polled_at) OVER (PARTITION BY producer_id ORDER BY polled_at) AS previous_at
    FROM api_snapshots LEFT JOIN producer_configs USING (producer_id)
),
numbered AS (
    SELECT *,
           count(*) FILTER (polled_at > previous_at + patience)
               OVER (PARTITION BY producer_id ORDER BY polled_at) AS session_no
    FROM polls
)
SELECT producer_id, min(polled_at) AS session_start, max(polled_at) AS session_end,
       count(*) AS snapshots, TIMESTAMP '2026-03-09 00:30:00' > session_end + patience AS ended
FROM numbered
GROUP BY producer_id, session_no, patience
