WITH points AS (
    SELECT symbol, ln(price_usd) AS y,
           (epoch_us(ingested_at) - min(epoch_us(ingested_at)) OVER (PARTITION BY symbol)) / 3600e6 AS t
    FROM ({{price_points}})
),
fits AS (
    SELECT symbol, regr_intercept(y, t) AS a, regr_slope(y, t) AS b
    FROM points GROUP BY ALL HAVING count(*) >= 10 AND max(t) >= 1
)
SELECT symbol, count(*) AS points, exp(b) AS hourly_factor, exp(a) AS fitted_first,
       exp(a + b * max(t)) AS fitted_last, exp(sqrt(avg(pow(y - a - b * t, 2)))) AS spread_factor
FROM points JOIN fits USING (symbol)
GROUP BY symbol, a, b
