WITH held AS (
    SELECT *, date_trunc('hour', ingested_at) AS hour_start,
           epoch_us(coalesce(
               lead(ingested_at) OVER (PARTITION BY symbol, hour_start ORDER BY ingested_at),
               hour_start + INTERVAL 1 HOUR
           )) - epoch_us(ingested_at) AS micros
    FROM ({{price_points}})
)
SELECT symbol, hour_start, count(*) AS points, arg_min(price_usd, ingested_at) AS open_price,
       max(price_usd) AS high_price, min(price_usd) AS low_price,
       arg_max(price_usd, ingested_at) AS close_price,
       sum(price_usd * micros) / sum(micros) AS time_weighted_price
FROM held
GROUP BY ALL
