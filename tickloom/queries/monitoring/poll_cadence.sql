WITH polls AS (
    SELECT producer_id, polled_at, u.polled_at IS NULL AS unusable,
           epoch_us(polled_at)
               - lag(epoch_us(polled_at)) OVER (PARTITION BY producer_id ORDER BY polled_at) AS gap
    FROM (SELECT DISTINCT producer_id, polled_at FROM api_snapshots)
    LEFT JOIN (SELECT DISTINCT producer_id, polled_at FROM ({{snapshot_objects}})) AS u
        USING (producer_id, polled_at)
)
SELECT producer_id, interval_seconds, count(polled_at) AS polls,
       count(*) FILTER (unusable) AS unusable_polls, max(gap) // 1000000 AS longest_gap_seconds,
       sum(greatest(gap // (interval_seconds::BIGINT * 1000000) - 1, 0))::BIGINT AS missed_polls
FROM (
    SELECT *, if(poll_interval_seconds > 0, poll_interval_seconds, 30) AS interval_seconds
    FROM polls FULL JOIN producer_configs USING (producer_id)
)
GROUP BY ALL
