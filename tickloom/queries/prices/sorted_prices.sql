-- The prices among which approx_price_quantiles picks its percentiles.
SELECT symbol, list(price_usd ORDER BY price_usd) AS prices FROM ({{priced_rows}}) GROUP BY ALL
