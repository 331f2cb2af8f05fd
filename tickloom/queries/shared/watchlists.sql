SELECT DISTINCT producer_id, symbol
FROM (SELECT producer_id, unnest(string_split(symbols, ',')) AS symbol FROM producer_configs)
WHERE symbol != ''
