-- The labels of large_move_risk, and the simple predictor that it has to keep up with.
SELECT symbol, hour_start, median(abs(log_return)) OVER line AS baseline,
       CASE WHEN lead(hour_start) OVER line = hour_start + INTERVAL 1 HOUR
            THEN abs(lead(log_return) OVER line) > 0.02 END AS large_move
FROM ({{hourly_returns}})
WINDOW line AS (PARTITION BY symbol ORDER BY hour_start)
QUALIFY hour_start >= TIMESTAMP '2026-03-07 12:00:00'
