SELECT symbol, change_24h_pct FROM ({{latest_prices}})
