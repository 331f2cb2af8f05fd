SELECT *, count(*) OVER past_hour AS points_1h, avg(price_usd) OVER past_hour AS mean_1h,
       count(*) OVER past_day AS points_24h, avg(price_usd) OVER past_day AS mean_24h
FROM ({{price_points}})
WINDOW past_hour AS (PARTITION BY symbol ORDER BY ingested_at RANGE INTERVAL 1 HOUR PRECEDING),
       past_day AS (PARTITION BY symbol ORDER BY ingested_at RANGE INTERVAL 24 HOUR PRECEDING)
