SELECT * FROM silver_prices WHERE isfinite(price_usd) AND price_usd > 0
