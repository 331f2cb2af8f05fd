-- Each coefficient is a simple slope on the part of its move that the other move doesn't explain.
WITH moves AS (
    SELECT *, least(greatest(log_return, -0.1), 0.1) AS move FROM ({{hourly_returns}})
),
examples AS (
    SELECT own.symbol, own.hour_start, own.close_price, own.move AS x, leader.move AS m, later.move AS y
    FROM moves AS own
    JOIN moves AS leader ON leader.symbol = 'quorvath' AND leader.hour_start = own.hour_start
    LEFT JOIN moves AS later
      ON later.symbol = own.symbol AND later.hour_start = own.hour_start + INTERVAL 1 HOUR
    WHERE own.symbol != 'quorvath'
),
training AS (
    SELECT *, x - regr_slope(x, m) OVER () * m AS only_x, m - regr_slope(m, x) OVER () * x AS only_m
    FROM examples WHERE hour_start < TIMESTAMP '2026-03-07 12:00:00' AND y IS NOT NULL
),
fit AS (
    SELECT regr_slope(y, only_x) AS b, regr_slope(y, only_m) AS c,
           avg(y) - b * avg(x) - c * avg(m) AS a
    FROM training
    WHERE isfinite(only_x) AND isfinite(only_m)
    HAVING 1 - pow(corr(x, m), 2) > 1e-12
)
SELECT symbol, hour_start, close_price, close_price * exp(a + b * x + c * m) AS forecast_price
FROM examples LEFT JOIN fit ON true
WHERE hour_start >= TIMESTAMP '2026-03-07 12:00:00'
