-- The delays among which approx_delivery_delay picks its percentiles.
SELECT msg_partition, appended_at::DATE AS append_date,
       list_sort(list(epoch_us(appended_at) - epoch_us(ingested_at))) AS delays
FROM ({{topic_events}})
GROUP BY ALL
