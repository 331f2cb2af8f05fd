-- The values that symbol_clusters splits into tiers.
SELECT symbol, median(abs(log_return)) AS typical_move
FROM ({{hourly_returns}})
GROUP BY ALL
HAVING count(*) >= 12
