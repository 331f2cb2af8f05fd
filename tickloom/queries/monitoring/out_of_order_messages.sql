WITH lags AS (
    SELECT msg_partition,
           max(micros) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - micros AS lag_us
    FROM (SELECT *, epoch_us(least(ingested_at, appended_at)) AS micros FROM ({{topic_events}}))
)
SELECT msg_partition,
       CASE WHEN lag_us = 0 THEN 'in_order' WHEN lag_us <= 60e6 THEN 'minute'
            WHEN lag_us <= 300e6 THEN 'run' WHEN lag_us <= 3600e6 THEN 'hour'
            ELSE 'beyond' END AS band,
       count(*) AS messages, max(lag_us) AS max_lag_us
FROM lags
GROUP BY ALL
