WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM ({{watchlist_correlations}})
    WHERE correlation >= 0.8
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS other FROM silver_prices
    UNION
    SELECT symbol, there FROM reachable JOIN links ON here = other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY ALL
