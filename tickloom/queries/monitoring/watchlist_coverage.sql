WITH polls AS (
    SELECT producer_id, count(DISTINCT polled_at) AS n FROM ({{snapshot_objects}}) GROUP BY ALL
),
answers AS (
    SELECT producer_id, symbol, count(DISTINCT polled_at) AS returned,
           count(DISTINCT polled_at) FILTER (price_usd IS NOT NULL) AS priced
    FROM ({{snapshot_quotes}})
    GROUP BY ALL
)
SELECT producer_id, symbol, w.symbol IS NOT NULL AS requested, coalesce(n, 0) AS polls,
       coalesce(returned, 0) AS returned_polls, coalesce(priced, 0) AS priced_polls
FROM ({{watchlists}}) AS w
FULL JOIN answers USING (producer_id, symbol)
LEFT JOIN polls USING (producer_id)
