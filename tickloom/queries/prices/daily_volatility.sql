SELECT symbol, hour_start::DATE AS ingest_date, count(*) AS return_count,
       sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM ({{hourly_returns}})
GROUP BY ALL
