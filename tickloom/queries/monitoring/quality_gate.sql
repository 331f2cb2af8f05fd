SELECT *,
       null_price_count = 0 AND non_positive_price_count = 0 AND total_recent_rows > 0 AS passed,
       concat_ws('; ',
           nullif(null_price_count, 0) || ' row(s) with NULL price_usd',
           nullif(non_positive_price_count, 0) || ' row(s) with price_usd <= 0',
           CASE WHEN total_recent_rows = 0 THEN 'no rows landed in Silver in the last hour' END
       ) AS failures
FROM ({{quality_metrics}})
