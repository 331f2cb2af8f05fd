WITH watched AS ({{watchlists}}),
moves AS ({{hourly_returns}}),
pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watched AS a JOIN watched AS b ON a.producer_id = b.producer_id AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS common_hours, corr(a.log_return, b.log_return) AS correlation
FROM pairs
JOIN moves AS a ON a.symbol = symbol_a
JOIN moves AS b ON b.symbol = symbol_b AND b.hour_start = a.hour_start
GROUP BY ALL
HAVING count(*) >= 24
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
